-- uses: user_daily_activity
SELECT stats_range, user_id, weekday, hour_of_day, coalesce(listen_count, 0) AS listen_count
FROM (SELECT DISTINCT stats_range, user_id FROM user_daily_activity)
CROSS JOIN (
    SELECT dayname(moment) AS weekday, hour(moment)::INT AS hour_of_day
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) hours(moment))
LEFT JOIN user_daily_activity USING (stats_range, user_id, weekday, hour_of_day)
