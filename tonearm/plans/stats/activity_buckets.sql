-- The buckets of each range's activity series.
-- uses: stats_ranges
WITH starts AS (
    SELECT stats_range, activity_from_ts, to_ts, step, pattern,
           unnest(range(activity_from_ts, to_ts, step)) AS bucket_start
    FROM stats_ranges JOIN (
        VALUES (['this_week', 'week'], INTERVAL 1 DAY, '%A %d %B %Y'),
               (['this_month', 'month', 'quarter'], INTERVAL 1 DAY, '%d %B %Y'),
               (['this_year', 'half_yearly', 'year'], INTERVAL 1 MONTH, '%B %Y'),
               (['all_time'], INTERVAL 1 YEAR, '%Y')
    ) kinds(names, step, pattern) ON list_contains(names, stats_range)
)
SELECT stats_range, activity_from_ts, to_ts, bucket_start, bucket_start + step - INTERVAL 1 MICROSECOND AS bucket_end,
       CASE pattern
           WHEN '%A %d %B %Y' THEN strftime(bucket_start, '%A %d %B %Y')
           WHEN '%d %B %Y' THEN strftime(bucket_start, '%d %B %Y')
           WHEN '%B %Y' THEN strftime(bucket_start, '%B %Y')
           ELSE strftime(bucket_start, '%Y') END AS label
FROM starts
