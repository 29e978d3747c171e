-- uses: corpus_plays
SELECT corpus, entity, artist_mbid, mbid, count(*) AS listen_count, count(DISTINCT listener) AS user_count
FROM (SELECT *, unnest(artist_credit_mbids) AS artist_mbid FROM corpus_plays)
WHERE mbid <> '' AND artist_mbid <> ''
GROUP BY ALL
