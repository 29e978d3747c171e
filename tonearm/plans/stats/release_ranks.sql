-- Each user's whole ranking of releases per range, before any cut.
-- uses: release_counts
SELECT *, count(*) OVER (PARTITION BY stats_range, user_id) AS ranked,
    row_number() OVER (
        PARTITION BY stats_range, user_id
        ORDER BY listen_count DESC, release_name DESC, release_mbid DESC, artist_name DESC, artist_mbids DESC)::INT
            AS rank
FROM release_counts
