-- uses: half_year_listens
SELECT user_id, recording_mbid, dense_rank() OVER (ORDER BY user_id)::INT AS user_index,
       dense_rank() OVER (ORDER BY recording_mbid)::INT AS recording_index, count(*) AS playcount,
       if(playcount = 1, 20, 30 + least(playcount, 20))::INT AS weight
FROM half_year_listens WHERE recording_mbid <> '' GROUP BY user_id, recording_mbid
