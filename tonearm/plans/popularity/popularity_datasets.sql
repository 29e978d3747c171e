-- uses: corpus_plays
SELECT corpus, entity, mbid, count(*) AS listen_count, count(DISTINCT listener) AS user_count
FROM (
    SELECT corpus, listener, entity, mbid FROM corpus_plays
    UNION ALL SELECT corpus, listener, 'artist', unnest(artist_credit_mbids) FROM corpus_plays
        WHERE entity = 'recording')
WHERE mbid <> ''
GROUP BY ALL
