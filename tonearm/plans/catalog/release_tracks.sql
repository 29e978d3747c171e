-- One row per track that has a recording.
WITH media AS (
    SELECT release_mbid, release_group_mbid, generate_subscripts(media, 1) AS medium_no, unnest(media).tracks AS tracks
    FROM releases
)
SELECT * FROM (
    SELECT * EXCLUDE (tracks), generate_subscripts(tracks, 1) AS track_no, unnest(tracks, recursive := true) FROM media)
WHERE recording_mbid IS NOT NULL
