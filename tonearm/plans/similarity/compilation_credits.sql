-- The real artists credited on each various-artists release.
-- uses: release_tracks, recording_credits
SELECT release_mbid, artist_mbid, artists.name, recordings.artist_credit_id, recordings.artist_credit_name
FROM releases JOIN release_tracks USING (release_mbid) JOIN recordings USING (recording_mbid)
JOIN recording_credits USING (recording_mbid) JOIN artists USING (artist_mbid)
WHERE releases.artist_credit_name = 'Various Artists' AND NOT is_placeholder
