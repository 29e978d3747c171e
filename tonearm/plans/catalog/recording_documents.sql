-- uses: recording_credits, artist_urls, voted_tags, canonical_recording_redirects, release_dimension
WITH edition AS (
    SELECT recording_mbid, release_mbid, release_name, release_group_mbid, caa_id
    FROM canonical_recording_redirects JOIN release_dimension ON release_mbid = canonical_release_mbid
), credited AS (
    SELECT recording_mbid, list(struct_pack(artist_mbid, credited_name, join_phrase, urls) ORDER BY place) AS entries
    FROM recording_credits JOIN artist_urls USING (artist_mbid) GROUP BY ALL
), performing AS (
    SELECT recording_mbid, list(struct_pack(artist_mbid, name, instrument) ORDER BY artist_mbid, instrument) AS entries
    FROM (SELECT DISTINCT * FROM (SELECT recording_mbid, unnest(performers, recursive := true) FROM recordings))
    JOIN artists USING (artist_mbid) GROUP BY ALL
), tagged AS (
    SELECT recording_mbid,
           list(struct_pack(level, mbid, tag, votes, is_genre) ORDER BY level, mbid, tag, votes, is_genre) AS entries
    FROM (
        SELECT recording_mbid, 'recording' AS level, recording_mbid AS mbid FROM recordings
        UNION SELECT recording_mbid, 'artist', artist_mbid FROM recording_credits
        UNION SELECT recording_mbid, 'release_group', release_group_mbid FROM edition)
    JOIN voted_tags USING (level, mbid) GROUP BY ALL
)
SELECT recording_mbid, name, length_ms, artist_credit_name, coalesce(credited.entries, []) AS artists,
       coalesce(performing.entries, []) AS performers, release_mbid, release_name, release_group_mbid, caa_id,
       coalesce(tagged.entries, []) AS tags
FROM recordings
LEFT JOIN credited USING (recording_mbid) LEFT JOIN performing USING (recording_mbid)
LEFT JOIN edition USING (recording_mbid) LEFT JOIN tagged USING (recording_mbid)
