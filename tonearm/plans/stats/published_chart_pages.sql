-- uses: user_top_recordings, user_top_releases, user_top_release_groups, stats_ranges
WITH charts AS (
    SELECT 'recordings' AS entity, recording_name AS name, recording_mbid AS mbid, * FROM user_top_recordings
    UNION ALL BY NAME
    SELECT 'releases' AS entity, release_name AS name, release_mbid AS mbid, * FROM user_top_releases
    UNION ALL BY NAME
    SELECT 'release_groups' AS entity, release_group_name AS name, release_group_mbid AS mbid, *
    FROM user_top_release_groups
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY entity, stats_range, user_id ORDER BY rank) - 1)::INT AS position
    FROM charts JOIN accounts USING (user_id)
    JOIN (SELECT stats_range, from_ts, to_ts FROM stats_ranges) USING (stats_range)
)
SELECT action_id, entity, position, user_name, name, p.mbid, artist_name, caa_id, listen_count, total_count, from_ts,
       to_ts
FROM user_actions a JOIN placed p ON p.user_id = other_user_id AND stats_range = a.label
WHERE kind = 'get_top_artists' AND coalesce(item_offset, 0) BETWEEN 0 AND position
  AND position - coalesce(item_offset, 0)::BIGINT < least(coalesce(item_count, 25), 1000)
