-- The distinct listens of the last 14 days, numbered from each listener's newest.
SELECT *, listened_at > TIMESTAMPTZ '2025-02-03 00:00:00+00' AS in_last_week,
       row_number() OVER (PARTITION BY listener_id ORDER BY listened_at DESC, recording_msid) AS place
FROM (SELECT DISTINCT user_id AS listener_id, listened_at, recording_msid FROM listens)
WHERE listened_at > TIMESTAMPTZ '2025-01-27 00:00:00+00' AND listened_at < TIMESTAMPTZ '2025-02-10 00:00:00+00'
