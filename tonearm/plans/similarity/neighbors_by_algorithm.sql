-- uses: merge_similarity_runs
WITH directed AS (
    SELECT algorithm, unnest([mbid0, mbid1]) AS mbid, unnest([mbid1, mbid0]) AS neighbor_mbid, score
    FROM merge_similarity_runs
), merges AS (
    SELECT neighbor_mbid, min(recording_mbid) AS merged_into
    FROM (SELECT recording_mbid, unnest(old_mbids) AS neighbor_mbid FROM recordings) GROUP BY ALL
)
SELECT algorithm, mbid,
       row_number() OVER (PARTITION BY algorithm, mbid ORDER BY score DESC, neighbor_mbid)::INT AS rank,
       neighbor_mbid, score, recording_mbid AS resolved_mbid, name AS neighbor_name, artist_credit_name
FROM directed LEFT JOIN merges USING (neighbor_mbid)
LEFT JOIN recordings ON recording_mbid = coalesce(merged_into, neighbor_mbid)
QUALIFY rank <= 100
