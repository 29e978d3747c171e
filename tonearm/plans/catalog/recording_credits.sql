-- One row per credit entry of each recording.
SELECT recording_mbid, generate_subscripts(entries, 1) AS place, unnest(entries, recursive := true)
FROM (SELECT recording_mbid, [c FOR c IN credits IF c.artist_mbid IS NOT NULL] AS entries FROM recordings)
