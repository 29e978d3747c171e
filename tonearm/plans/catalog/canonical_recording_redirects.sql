-- uses: released_recordings, canonical_recordings
SELECT DISTINCT r.recording_mbid, c.recording_mbid AS canonical_recording_mbid,
       c.release_mbid AS canonical_release_mbid, r.recording_mbid <> c.recording_mbid AS is_redirect
FROM released_recordings r JOIN canonical_recordings c ON lookup_key = song_key AND NOT with_release
