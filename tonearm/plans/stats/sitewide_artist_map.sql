-- uses: sitewide_top_artists, artist_countries
SELECT stats_range, alpha3 AS country, count(*) AS artist_count, sum(t.listen_count)::BIGINT AS listen_count,
       list(artist_mbid ORDER BY t.listen_count DESC, artist_mbid) AS artist_mbids
FROM sitewide_top_artists t JOIN artist_countries USING (artist_mbid)
WHERE alpha3 IS NOT NULL
GROUP BY ALL
