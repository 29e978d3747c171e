-- uses: artist_counts
WITH capped AS (
    SELECT stats_range, min(artist_name) AS artist_name, artist_mbid, shown,
           sum(least(listen_count, 500))::BIGINT AS listen_count
    FROM artist_counts
    WHERE stats_range <> '2024'
    GROUP BY stats_range, lower(artist_name), artist_mbid, shown
), ranks AS (
    SELECT *, count(*) OVER (PARTITION BY stats_range) AS ranked, row_number() OVER (
        PARTITION BY stats_range
        ORDER BY listen_count DESC, artist_name DESC, artist_mbid DESC)::INT AS rank
    FROM capped
)
SELECT stats_range, rank, artist_name, artist_mbid, listen_count,
       ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY stats_range) AS total_count
FROM ranks
WHERE rank <= 1000
QUALIFY shown
