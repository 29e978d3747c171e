-- uses: similar_recordings, similar_artists
WITH directed AS (
    SELECT entity, unnest([mbid0, mbid1]) AS mbid, unnest([mbid1, mbid0]) AS neighbor_mbid, score
    FROM (SELECT 'recording' AS entity, * FROM similar_recordings UNION ALL SELECT 'artist', * FROM similar_artists)
), names AS (
    SELECT 'recording' AS entity, recording_mbid AS neighbor_mbid, name FROM recordings
    UNION ALL SELECT 'artist', artist_mbid, name FROM artists
)
SELECT entity, mbid, row_number() OVER (PARTITION BY entity, mbid ORDER BY score DESC, neighbor_mbid)::INT AS rank,
       neighbor_mbid, name AS neighbor_name, score
FROM directed LEFT JOIN names USING (entity, neighbor_mbid)
QUALIFY rank <= 100
