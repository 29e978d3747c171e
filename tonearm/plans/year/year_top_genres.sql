-- uses: recording_genres
SELECT *, 100 * genre_count / sum(genre_count) OVER (PARTITION BY user_id) AS genre_percent,
       rank() OVER (PARTITION BY user_id ORDER BY genre_count DESC)::INT AS rank
FROM (
    SELECT user_id, tag AS genre, sum(votes)::BIGINT AS genre_count
    FROM listens JOIN recording_genres USING (recording_mbid) WHERE year(listened_at) = 2024 GROUP BY ALL)
QUALIFY rank <= 25
