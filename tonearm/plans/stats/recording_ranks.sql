-- Each user's whole ranking of recordings per range, before any cut.
-- uses: recording_counts
SELECT *, count(*) OVER (PARTITION BY stats_range, user_id) AS ranked,
    row_number() OVER (
        PARTITION BY stats_range, user_id
        ORDER BY listen_count DESC, recording_name DESC, recording_mbid DESC, artist_name DESC, artist_mbids DESC,
                 release_name DESC, release_mbid DESC)::INT AS rank
FROM recording_counts
