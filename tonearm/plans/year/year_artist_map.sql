-- uses: artist_countries
SELECT user_id, alpha3 AS country, count(*) AS artist_count, sum(plays)::BIGINT AS listen_count,
       list(artist_mbid ORDER BY plays DESC, name DESC, artist_mbid DESC) AS artist_mbids
FROM (
    SELECT user_id, artist_mbid, count(*) AS plays
    FROM (SELECT user_id, unnest(artist_credit_mbids) AS artist_mbid FROM listens WHERE year(listened_at) = 2024)
    GROUP BY ALL)
JOIN artist_countries USING (artist_mbid)
WHERE alpha3 IS NOT NULL
GROUP BY ALL
