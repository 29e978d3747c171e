-- uses: recording_ranks, release_dimension
SELECT stats_range, user_id, rank, recording_name, recording_mbid, artist_name, artist_mbids, release_name,
       release_mbid,
       coalesce([c.credited_name FOR c IN credits IF c.artist_mbid IS NOT NULL], []) AS credited_names, caa_id,
       listen_count, ranked - count(*) FILTER (NOT shown) OVER (PARTITION BY stats_range, user_id) AS total_count
FROM recording_ranks
LEFT JOIN recordings USING (recording_mbid)
LEFT JOIN (SELECT release_mbid, caa_id FROM release_dimension) USING (release_mbid)
WHERE stats_range <> '2024' AND rank <= 1000
QUALIFY shown
