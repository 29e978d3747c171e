-- Every listen once for each range it is in, the calendar year 2024 included.
-- uses: stats_ranges
SELECT stats_range, listens.*, coalesce([id FOR id IN artist_credit_mbids IF id IS NOT NULL], []) AS sent_artists
FROM listens JOIN (
    SELECT stats_range, from_ts, to_ts FROM stats_ranges
    UNION ALL SELECT '2024', TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
) ON listened_at BETWEEN from_ts AND to_ts
