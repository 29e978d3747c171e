-- Each user's whole ranking of artists per range, before any cut.
-- uses: artist_counts
SELECT *, count(*) OVER (PARTITION BY stats_range, user_id) AS ranked,
    row_number() OVER (
        PARTITION BY stats_range, user_id
        ORDER BY listen_count DESC, artist_name DESC, artist_mbid DESC)::INT AS rank
FROM artist_counts
