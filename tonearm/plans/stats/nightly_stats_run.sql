-- uses: user_top_artists, user_top_recordings, user_top_releases, user_top_release_groups
-- uses: sitewide_top_artists, sitewide_top_recordings, sitewide_top_releases, sitewide_top_release_groups
-- uses: user_listening_activity, user_daily_activity, sitewide_listening_activity
-- uses: artist_top_listeners, release_group_top_listeners
WITH published(statistic, stats_range, listens) AS (
    SELECT 'user_top_artists', stats_range, listen_count FROM user_top_artists
    UNION ALL SELECT 'user_top_recordings', stats_range, listen_count FROM user_top_recordings
    UNION ALL SELECT 'user_top_releases', stats_range, listen_count FROM user_top_releases
    UNION ALL SELECT 'user_top_release_groups', stats_range, listen_count FROM user_top_release_groups
    UNION ALL SELECT 'sitewide_top_artists', stats_range, listen_count FROM sitewide_top_artists
    UNION ALL SELECT 'sitewide_top_recordings', stats_range, listen_count FROM sitewide_top_recordings
    UNION ALL SELECT 'sitewide_top_releases', stats_range, listen_count FROM sitewide_top_releases
    UNION ALL SELECT 'sitewide_top_release_groups', stats_range, listen_count FROM sitewide_top_release_groups
    UNION ALL SELECT 'user_listening_activity', stats_range, listen_count FROM user_listening_activity
    UNION ALL SELECT 'user_daily_activity', stats_range, listen_count FROM user_daily_activity
    UNION ALL SELECT 'sitewide_listening_activity', stats_range, listen_count FROM sitewide_listening_activity
    UNION ALL SELECT 'artist_top_listeners', stats_range, listen_count FROM artist_top_listeners
    UNION ALL SELECT 'release_group_top_listeners', stats_range, listen_count FROM release_group_top_listeners
), statistics AS (
    SELECT unnest([
        'user_top_artists', 'user_top_recordings', 'user_top_releases', 'user_top_release_groups',
        'sitewide_top_artists', 'sitewide_top_recordings', 'sitewide_top_releases', 'sitewide_top_release_groups',
        'user_listening_activity', 'user_daily_activity', 'sitewide_listening_activity',
        'artist_top_listeners', 'release_group_top_listeners']) AS statistic
)
SELECT statistic, stats_range, from_ts, to_ts, count(listens) AS row_count,
       coalesce(sum(listens), 0)::BIGINT AS listen_sum
FROM statistics CROSS JOIN stats_ranges LEFT JOIN published USING (statistic, stats_range)
GROUP BY ALL
