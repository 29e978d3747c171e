-- uses: stats_ranges
SELECT stats_range, user_id, dayname(listened_at) AS weekday, hour(listened_at)::INT AS hour_of_day,
       count(*) AS listen_count
FROM stats_ranges JOIN listens ON listened_at BETWEEN from_ts AND to_ts
GROUP BY ALL
