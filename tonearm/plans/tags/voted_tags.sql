-- Every tag entry with positive votes, with the kind and id of the entity that carries it.
SELECT * FROM (
    SELECT 'artist' AS level, artist_mbid AS mbid, unnest(tags, recursive := true) FROM artists
    UNION ALL SELECT 'recording', recording_mbid, unnest(tags, recursive := true) FROM recordings
    UNION ALL SELECT 'release', release_mbid, unnest(tags, recursive := true) FROM releases
    UNION ALL SELECT 'release_group', release_group_mbid, unnest(tags, recursive := true) FROM release_groups)
WHERE tag IS NOT NULL AND votes > 0
