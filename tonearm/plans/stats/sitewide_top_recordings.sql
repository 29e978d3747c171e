-- uses: recording_counts, release_dimension
WITH capped AS (
    SELECT stats_range, min(recording_name) AS recording_name, recording_mbid, min(artist_name) AS artist_name,
           artist_mbids, min(release_name) AS release_name, release_mbid, shown,
           sum(least(listen_count, 500))::BIGINT AS listen_count
    FROM recording_counts
    WHERE stats_range <> '2024'
    GROUP BY stats_range, lower(recording_name), recording_mbid, lower(artist_name), artist_mbids,
             lower(release_name), release_mbid, shown
), ranks AS (
    SELECT *, count(*) OVER (PARTITION BY stats_range) AS ranked, row_number() OVER (
        PARTITION BY stats_range
        ORDER BY listen_count DESC, recording_name DESC, recording_mbid DESC, artist_name DESC, artist_mbids DESC,
                 release_name DESC, release_mbid DESC)::INT AS rank
    FROM capped
)
SELECT stats_range, rank, recording_name, recording_mbid, artist_name, artist_mbids, release_name, release_mbid,
       caa_id, listen_count, ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY stats_range) AS total_count
FROM ranks
LEFT JOIN (SELECT release_mbid, caa_id FROM release_dimension) USING (release_mbid)
WHERE rank <= 1000
QUALIFY shown
