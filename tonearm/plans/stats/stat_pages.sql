-- uses: user_top_artists
WITH chart AS (
    SELECT *, (row_number() OVER (PARTITION BY stats_range, user_id ORDER BY rank) - 1)::INT AS position
    FROM user_top_artists JOIN accounts USING (user_id)
)
SELECT action_id, position, user_name, artist_name, artist_mbid, listen_count, total_count
FROM user_actions a JOIN chart ON chart.user_id = other_user_id AND stats_range = a.label
WHERE kind = 'get_top_artists' AND coalesce(item_offset, 0) BETWEEN 0 AND position
  AND position - coalesce(item_offset, 0)::BIGINT < least(coalesce(item_count, 25), 1000)
