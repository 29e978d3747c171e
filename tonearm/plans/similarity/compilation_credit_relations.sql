-- uses: compilation_credits
WITH named AS (
    SELECT release_mbid, artist_credit_id AS id, min(artist_credit_name) OVER (PARTITION BY artist_credit_id) AS name
    FROM compilation_credits
)
SELECT a.id AS artist_credit_id0, b.id AS artist_credit_id1, a.name AS name0, b.name AS name1,
       2 * count(DISTINCT release_mbid) AS score
FROM named a JOIN named b USING (release_mbid) WHERE a.id < b.id GROUP BY ALL HAVING score > 2
