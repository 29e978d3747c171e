-- uses: recording_tags, import_history_corpus
SELECT recording_mbid, source, tag, votes,
       coalesce((dense_rank() OVER (scale ORDER BY plays DESC) - 1) / nullif(count(DISTINCT plays) OVER scale - 1, 0),
           1)
           AS popularity_percent
FROM (
    SELECT recording_mbid, source, tag, votes, count(user_id) AS plays
    FROM recording_tags LEFT JOIN import_history_corpus USING (recording_mbid) GROUP BY ALL)
WINDOW scale AS (PARTITION BY source, tag)
