-- uses: release_counts
WITH capped AS (
    SELECT stats_range, min(release_name) AS release_name, release_mbid, min(artist_name) AS artist_name,
           artist_mbids, caa_id, shown, sum(least(listen_count, 500))::BIGINT AS listen_count
    FROM release_counts
    WHERE stats_range <> '2024'
    GROUP BY stats_range, lower(release_name), release_mbid, lower(artist_name), artist_mbids, caa_id, shown
), ranks AS (
    SELECT *, count(*) OVER (PARTITION BY stats_range) AS ranked, row_number() OVER (
        PARTITION BY stats_range
        ORDER BY listen_count DESC, release_name DESC, release_mbid DESC, artist_name DESC, artist_mbids DESC)::INT
            AS rank
    FROM capped
)
SELECT stats_range, rank, release_name, release_mbid, artist_name, artist_mbids, caa_id, listen_count,
       ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY stats_range) AS total_count
FROM ranks
WHERE rank <= 1000
QUALIFY shown
