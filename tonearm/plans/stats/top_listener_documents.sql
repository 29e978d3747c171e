-- uses: artist_top_listeners, release_group_top_listeners
SELECT entity, stats_range, mbid, total_listen_count, total_user_count,
       coalesce(list(struct_pack(user_name, listen_count) ORDER BY rank) FILTER (user_name IS NOT NULL), [])
           AS listeners
FROM (
    SELECT 'artist' AS entity, artist_mbid AS mbid, * FROM artist_top_listeners
    UNION ALL BY NAME
    SELECT 'release_group' AS entity, release_group_mbid AS mbid, * FROM release_group_top_listeners)
LEFT JOIN accounts USING (user_id)
GROUP BY ALL
