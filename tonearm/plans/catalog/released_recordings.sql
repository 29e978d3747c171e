-- Each recording on each ranked release, with its folded names.
-- uses: release_tracks, canonical_releases, folded_names
SELECT a.folded || t.folded AS song_key, e.folded AS release_key, recording_mbid, s.name AS recording_name,
       s.artist_credit_id, s.artist_credit_name,
       coalesce([c.artist_mbid FOR c IN s.credits IF c.artist_mbid IS NOT NULL], []) AS artist_mbids,
       release_mbid, r.name AS release_name, release_rank
FROM release_tracks
JOIN recordings s USING (recording_mbid)
JOIN releases r USING (release_mbid)
JOIN canonical_releases USING (release_mbid)
JOIN folded_names a ON a.name = s.artist_credit_name
JOIN folded_names t ON t.name = s.name
JOIN folded_names e ON e.name = r.name
WHERE release_rank IS NOT NULL AND length(s.artist_credit_name || s.name || r.name) < 500
