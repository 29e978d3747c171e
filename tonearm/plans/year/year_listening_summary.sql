WITH played AS (FROM listens WHERE year(listened_at) = 2024), totals AS (
    SELECT user_id, count(*) AS listen_count, sum(coalesce(length_ms, 180000)) / 1000 AS listening_seconds
    FROM played LEFT JOIN recordings USING (recording_mbid) GROUP BY ALL
), weekdays AS (
    SELECT user_id, dayname(listened_at) AS top_weekday FROM played GROUP BY user_id, top_weekday, isodow(listened_at)
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, isodow(listened_at))
), discovered AS (
    SELECT user_id, artist FROM (SELECT *, unnest(artist_credit_mbids) AS artist FROM listens)
    GROUP BY ALL HAVING year(min(listened_at)) = 2024
)
SELECT user_id, listen_count, listening_seconds, top_weekday, count(artist) AS new_artist_count
FROM totals JOIN weekdays USING (user_id) LEFT JOIN discovered USING (user_id) GROUP BY ALL
