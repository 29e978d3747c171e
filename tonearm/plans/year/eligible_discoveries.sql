-- The tracks that a discovery playlist is drawn from.
-- uses: year_tracks, recording_credits
SELECT DISTINCT user_id, recording_mbid, listen_count
FROM year_tracks JOIN (SELECT DISTINCT recording_mbid, artist_mbid FROM recording_credits) USING (recording_mbid)
WHERE is_discovery
QUALIFY rank() OVER (PARTITION BY user_id, artist_mbid ORDER BY listen_count DESC) <= 2
