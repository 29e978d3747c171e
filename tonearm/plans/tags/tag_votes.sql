-- Every way in which a tag's votes reach a recording.
-- uses: voted_tags, recording_credits, release_tracks
WITH tracks AS (
    FROM release_tracks SEMI JOIN release_groups USING (release_group_mbid) SEMI JOIN recordings USING (recording_mbid)
)
SELECT recording_mbid, source, tag, votes, is_genre
FROM (
    SELECT recording_mbid, 'recording' AS source, 'recording' AS level, recording_mbid AS mbid FROM recordings
    UNION ALL SELECT recording_mbid, 'artist', 'artist', artist_mbid FROM recording_credits
    UNION ALL SELECT recording_mbid, 'release-group', 'release_group', release_group_mbid FROM tracks
    UNION ALL SELECT recording_mbid, 'release-group', 'release', edition.release_mbid
              FROM tracks JOIN releases edition USING (release_group_mbid))
JOIN voted_tags USING (level, mbid)
