-- uses: requested_ids, canonical_releases, canonical_recording_redirects
WITH entities AS (
    SELECT 'artist' AS entity, artist_mbid AS id, name, old_mbids, NULL AS canonical_mbid FROM artists
    UNION ALL
    SELECT 'release', release_mbid, name, old_mbids, coalesce(canonical_release_mbid, release_mbid)
    FROM releases JOIN canonical_releases USING (release_mbid)
    UNION ALL
    SELECT 'recording', recording_mbid, name, old_mbids, coalesce(canonical_recording_mbid, recording_mbid)
    FROM recordings LEFT JOIN canonical_recording_redirects USING (recording_mbid)
), known AS (
    SELECT *, unnest(old_mbids) AS mbid, 1 AS choice FROM entities UNION ALL SELECT *, id, 2 FROM entities
)
SELECT action_id, position, entity, r.mbid AS original_mbid, id AS mbid, name, canonical_mbid
FROM requested_ids r LEFT JOIN known USING (entity, mbid)
QUALIFY 1 = row_number() OVER (PARTITION BY action_id, position ORDER BY choice, id)
