SELECT user_id, recording_mbid, name AS recording_name, artist_credit_name AS artist_name,
       count(*) FILTER (year(listened_at) = 2024) AS listen_count, min(listened_at) AS first_listened_at,
       year(first_listened_at) = 2024 AND listen_count >= 4 AS is_discovery
FROM listens JOIN recordings USING (recording_mbid)
GROUP BY user_id, recording_mbid, name, artist_credit_name HAVING listen_count > 0
