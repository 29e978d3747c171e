-- Each user's whole ranking of release groups per range, before any cut.
-- uses: release_group_counts
SELECT *, count(*) OVER (PARTITION BY stats_range, user_id) AS ranked,
    row_number() OVER (
        PARTITION BY stats_range, user_id
        ORDER BY listen_count DESC, release_group_name DESC, release_group_mbid DESC, artist_name DESC,
                 artist_mbids DESC)::INT AS rank
FROM release_group_counts
