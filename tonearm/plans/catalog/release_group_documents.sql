-- uses: artist_urls, voted_tags, release_group_dimension, canonical_releases, release_tracks
WITH credited AS (
    SELECT release_group_mbid, list(struct_pack(artist_mbid, credited_name, join_phrase, urls) ORDER BY place)
        AS entries
    FROM (SELECT release_group_mbid, generate_subscripts(credits, 1) AS place, unnest(credits, recursive := true)
          FROM release_groups)
    JOIN artist_urls USING (artist_mbid) GROUP BY ALL
), tagged AS (
    SELECT mbid AS release_group_mbid, list(struct_pack(tag, votes, is_genre) ORDER BY tag, votes, is_genre) AS entries
    FROM voted_tags WHERE level = 'release_group' GROUP BY ALL
), track_lists AS (
    SELECT release_mbid, medium_no,
           list(struct_pack(recording_mbid, name, artist_credit_name, length_ms) ORDER BY track_no) AS tracks
    FROM release_tracks LEFT JOIN recordings USING (recording_mbid) GROUP BY ALL
), carriers AS (
    SELECT release_mbid,
           list({medium_format: medium.medium_format, tracks: coalesce(tracks, [])} ORDER BY medium_no) AS entries
    FROM (SELECT release_mbid, generate_subscripts(media, 1) AS medium_no, unnest(media) AS medium FROM releases)
    LEFT JOIN track_lists USING (release_mbid, medium_no) WHERE medium IS NOT NULL GROUP BY ALL
)
SELECT release_group_mbid, name, primary_type, caa_id, coalesce(credited.entries, []) AS artists,
       coalesce(tagged.entries, []) AS tags, release_mbid, coalesce(carriers.entries, []) AS media
FROM release_groups JOIN release_group_dimension USING (release_group_mbid)
LEFT JOIN (FROM canonical_releases WHERE release_mbid = canonical_release_mbid) USING (release_group_mbid)
LEFT JOIN credited USING (release_group_mbid) LEFT JOIN tagged USING (release_group_mbid)
LEFT JOIN carriers USING (release_mbid)
