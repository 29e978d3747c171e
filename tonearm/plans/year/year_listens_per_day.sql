WITH played AS (SELECT user_id, listened_at, listened_at::DATE AS listen_day FROM listens
    WHERE year(listened_at) = 2024)
SELECT user_id, listen_day, count(listened_at) AS listen_count
FROM (SELECT DISTINCT user_id FROM played)
CROSS JOIN (SELECT DATE '2024-01-01' + n::INT AS listen_day FROM range(366) days(n))
LEFT JOIN played USING (user_id, listen_day)
GROUP BY ALL
