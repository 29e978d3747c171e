-- uses: release_group_ranks
SELECT stats_range, user_id, rank, release_group_name, release_group_mbid, artist_name, artist_mbids, caa_id,
       listen_count, ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY stats_range, user_id) AS total_count
FROM release_group_ranks
WHERE stats_range <> '2024' AND rank <= 1000
QUALIFY shown
