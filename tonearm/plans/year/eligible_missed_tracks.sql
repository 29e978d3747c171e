-- The tracks that a playlist of missed music is drawn from.
-- uses: year_similar_users, recording_credits
WITH nearest AS (FROM year_similar_users WHERE rank <= 3), candidates AS (
    SELECT n.user_id, recording_mbid, count(*) AS score
    FROM nearest n JOIN listens l ON l.user_id = other_user_id
    WHERE recording_mbid <> '' AND year(listened_at) >= 2024 GROUP BY ALL
), kept AS (
    FROM candidates ANTI JOIN listens USING (user_id, recording_mbid)
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY score DESC) <= 200
)
SELECT DISTINCT user_id, recording_mbid, score, neighbor_ids
FROM kept JOIN (SELECT DISTINCT recording_mbid, artist_mbid FROM recording_credits) USING (recording_mbid)
JOIN (SELECT user_id, list(other_user_id ORDER BY rank) AS neighbor_ids FROM nearest GROUP BY ALL) USING (user_id)
QUALIFY rank() OVER (PARTITION BY user_id, artist_mbid ORDER BY score DESC) <= 2
