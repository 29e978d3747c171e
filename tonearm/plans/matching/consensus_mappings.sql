-- uses: manual_matches
SELECT recording_msid, recording_mbid, count(*) AS user_count, max(voted) AS latest_vote
FROM manual_matches GROUP BY recording_msid, recording_mbid HAVING user_count >= 3
QUALIFY 1 = row_number() OVER (PARTITION BY recording_msid ORDER BY user_count DESC, latest_vote DESC, recording_mbid)
