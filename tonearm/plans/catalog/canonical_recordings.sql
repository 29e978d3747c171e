-- uses: released_recordings
SELECT with_release, song_key || if(with_release, release_key, '') AS lookup_key, r.* EXCLUDE (song_key, release_key)
FROM released_recordings r, (VALUES (false), (true)) kinds(with_release)
QUALIFY 1 = row_number() OVER (PARTITION BY with_release, lookup_key ORDER BY release_rank, recording_mbid)
