WITH anchor AS (
    SELECT coalesce(max(listened_at), TIMESTAMPTZ '2002-01-01 00:00:00+00') AS latest, date_trunc('day', latest)
        AS today
    FROM listens
), periods(stats_range, span, running) AS (
    VALUES ('this_week', INTERVAL 7 DAY, true), ('this_month', INTERVAL 1 MONTH, true),
           ('this_year', INTERVAL 12 MONTH, true), ('week', INTERVAL 7 DAY, false), ('month', INTERVAL 1 MONTH, false),
           ('quarter', INTERVAL 3 MONTH, false), ('half_yearly', INTERVAL 6 MONTH, false),
           ('year', INTERVAL 12 MONTH, false)
), bounds AS (
    SELECT stats_range,
           if(running, time_bucket(span, today - INTERVAL 1 DAY), time_bucket(span, today) - span) AS from_ts,
           if(running, today, time_bucket(span, today)) AS to_ts,
           from_ts - span AS activity_from_ts
    FROM periods, anchor
    UNION ALL
    SELECT 'all_time', TIMESTAMPTZ '2002-01-01 00:00:00+00', latest, TIMESTAMPTZ '2002-01-01 00:00:00+00' FROM anchor
)
SELECT bounds.*, count(user_id) AS listen_count, count(DISTINCT user_id) AS user_count
FROM bounds LEFT JOIN listens ON listened_at BETWEEN from_ts AND to_ts
GROUP BY ALL
