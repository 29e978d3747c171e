-- uses: popularity_by_artist, canonical_recording_redirects, release_dimension, cover_colors
WITH top AS (
    SELECT *, row_number() OVER (PARTITION BY artist_mbid, entity ORDER BY listen_count DESC, mbid)::INT AS rank
    FROM popularity_by_artist WHERE corpus = 'pooled' QUALIFY rank <= 10
), shown AS (
    SELECT 'recording' AS entity, recording_mbid AS mbid, name, caa_id, caa_release_mbid AS release_mbid
    FROM recordings LEFT JOIN canonical_recording_redirects USING (recording_mbid)
    LEFT JOIN release_dimension d ON d.release_mbid = canonical_release_mbid
    UNION ALL
    SELECT 'release_group', release_group_mbid, release_group_name, caa_id, caa_release_mbid
        FROM release_group_dimension
)
SELECT artist_mbid, entity, rank, mbid, name, listen_count, user_count, caa_id,
       printf('%02x%02x%02x', red, green, blue) AS color
FROM top JOIN shown USING (entity, mbid) LEFT JOIN cover_colors USING (release_mbid, caa_id)
