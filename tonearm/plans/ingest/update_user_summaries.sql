WITH arrived AS (
    SELECT user_id, listened_at, recording_msid, min(created) AS arrival FROM listens
    GROUP BY ALL HAVING arrival <= TIMESTAMPTZ '2025-02-10 00:00:00+00'
)
SELECT user_id, count(arrival) AS listen_count, min(listened_at) AS min_listened_at, max(listened_at)
    AS max_listened_at,
       count(*) FILTER (arrival > TIMESTAMPTZ '2025-02-01 00:00:00+00') AS added_count,
       (SELECT count(*) FROM arrived) AS site_total
FROM (SELECT user_id FROM accounts UNION SELECT user_id FROM listens) LEFT JOIN arrived USING (user_id)
GROUP BY user_id
