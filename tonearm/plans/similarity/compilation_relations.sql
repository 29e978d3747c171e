-- uses: compilation_credits
SELECT a.artist_mbid AS mbid0, b.artist_mbid AS mbid1, a.name AS name0, b.name AS name1,
       2 * count(DISTINCT release_mbid) AS score
FROM compilation_credits a JOIN compilation_credits b USING (release_mbid)
WHERE a.artist_mbid < b.artist_mbid GROUP BY ALL HAVING score > 2
