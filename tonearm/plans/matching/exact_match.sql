-- uses: mapping_backlog, canonical_recordings, folded_names
WITH keys AS (
    SELECT recording_msid, unnest([true, false]) AS with_release,
           unnest([a.folded || t.folded || r.folded, a.folded || t.folded]) AS lookup_key
    FROM mapping_backlog JOIN track_texts USING (recording_msid)
    JOIN folded_names a ON a.name = artist_name JOIN folded_names t ON t.name = track_name
    LEFT JOIN folded_names r ON r.name = nullif(release_name, '')
)
SELECT recording_msid,
       CASE WHEN recording_mbid IS NULL THEN 'none' WHEN with_release THEN 'with_release' ELSE 'without_release' END
           AS stage,
       recording_mbid, release_mbid, artist_credit_id
FROM keys LEFT JOIN canonical_recordings USING (with_release, lookup_key)
QUALIFY 1 = row_number() OVER (PARTITION BY recording_msid ORDER BY recording_mbid IS NULL, with_release DESC)
