-- uses: manual_matches, consensus_mappings, canonical_recording_redirects
WITH resolved AS (
    SELECT user_id, listened_at, created, recording_msid, l.recording_mbid AS old_recording_mbid,
           coalesce(own.recording_mbid, t.recording_mbid, agreed.recording_mbid) AS recording_mbid,
           CASE WHEN own.recording_mbid NOT NULL THEN 'own' WHEN t.recording_mbid NOT NULL THEN 'auto'
                ELSE 'consensus' END AS source
    FROM listens l LEFT JOIN manual_matches own USING (user_id, recording_msid)
    LEFT JOIN track_texts t USING (recording_msid) LEFT JOIN consensus_mappings agreed USING (recording_msid)
)
SELECT user_id, listened_at, created, recording_msid, s.artist_credit_name AS artist_name, s.artist_credit_id,
       r.name AS release_name, release_mbid, s.name AS recording_name, recording_mbid,
       coalesce([c.artist_mbid FOR c IN s.credits IF c.artist_mbid IS NOT NULL], []) AS artist_credit_mbids,
       old_recording_mbid, source
FROM resolved JOIN recordings s USING (recording_mbid) LEFT JOIN canonical_recording_redirects USING (recording_mbid)
LEFT JOIN releases r ON release_mbid = canonical_release_mbid
WHERE recording_mbid IS DISTINCT FROM old_recording_mbid
