-- The listens from the month that lies 180 days before the latest listen on.
SELECT * FROM listens
WHERE listened_at >= (
    SELECT start - to_days(day(start) - 1) FROM (SELECT max(listened_at) - INTERVAL 180 DAY AS start FROM listens))
