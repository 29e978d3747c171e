-- uses: artist_ranks
SELECT stats_range, user_id, rank, artist_name, artist_mbid, listen_count,
       ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY stats_range, user_id) AS total_count
FROM artist_ranks
WHERE stats_range <> '2024' AND rank <= 1000
QUALIFY shown
