-- uses: half_year_listens, manual_matches
WITH most_played AS (
    SELECT user_id, recording_msid, recording_name, artist_name, release_name, count(*) AS listen_count,
           max(listened_at) AS last_listened_at
    FROM half_year_listens WHERE recording_mbid IS NULL AND recording_name <> '' AND artist_name <> ''
    GROUP BY user_id, recording_msid, recording_name, artist_name, release_name
    QUALIFY 1000 >= row_number() OVER (
        PARTITION BY user_id
        ORDER BY listen_count DESC, last_listened_at DESC, recording_msid, recording_name, artist_name, release_name)
)
SELECT user_id, (row_number() OVER (
           PARTITION BY user_id ORDER BY last_listened_at DESC, recording_msid, recording_name, artist_name,
               release_name
       ) - 1)::INT AS position, * EXCLUDE (user_id)
FROM most_played ANTI JOIN manual_matches USING (user_id, recording_msid)
