-- uses: canonical_recordings
SELECT * EXCLUDE (with_release) REPLACE (coalesce(array_to_string(artist_mbids, ','), '') AS artist_mbids)
FROM canonical_recordings WHERE NOT with_release
