-- uses: fresh_releases
WITH confident AS (
    SELECT user_id, release_mbid, count(*) AS confidence
    FROM (SELECT user_id, unnest(artist_credit_mbids) AS artist_mbid FROM listens WHERE year(listened_at) >= 2002)
    JOIN (SELECT release_mbid, unnest(artist_mbids) AS artist_mbid FROM fresh_releases) USING (artist_mbid)
    GROUP BY ALL HAVING confidence >= 10
)
SELECT user_id, release_mbid, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, release_mbid)::INT
    AS rank,
       confidence, release_name, artist_name, release_date, release_date > DATE '2025-02-10' AS is_future
FROM confident JOIN fresh_releases USING (release_mbid)
