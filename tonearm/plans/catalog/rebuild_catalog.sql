-- uses: recording_documents
SELECT recording_msid, t.recording_mbid, match_type, d.recording_mbid IS NULL AS invalidated,
       if(invalidated, TIMESTAMPTZ '1970-01-01 00:00:00+00', t.last_updated) AS last_updated,
       d.name AS recording_name, d.release_mbid, g.name AS release_group_name, a.name AS first_artist_name
FROM track_texts t
LEFT JOIN recording_documents d ON d.recording_mbid = t.recording_mbid
LEFT JOIN release_groups g ON g.release_group_mbid = d.release_group_mbid
LEFT JOIN artists a ON a.artist_mbid = d.artists[1].artist_mbid
WHERE match_type <> 'no_match'
