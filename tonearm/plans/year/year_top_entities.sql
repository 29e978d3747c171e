-- uses: artist_ranks, recording_ranks, release_group_ranks
SELECT entity, user_id, rank, name, mbid, artist_name, listen_count,
       ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY entity, user_id) AS total_count
FROM (
    SELECT 'artists' AS entity, artist_name AS name, artist_mbid AS mbid, * FROM artist_ranks
    UNION ALL BY NAME
    SELECT 'recordings' AS entity, recording_name AS name, recording_mbid AS mbid, * FROM recording_ranks
    UNION ALL BY NAME
    SELECT 'release_groups' AS entity, release_group_name AS name, release_group_mbid AS mbid, *
        FROM release_group_ranks)
WHERE stats_range = '2024' AND rank <= 50
QUALIFY shown
