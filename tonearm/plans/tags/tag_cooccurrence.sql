-- uses: voted_tags
SELECT a.tag AS tag0, b.tag AS tag1, 2 * count(DISTINCT (level, mbid)) AS score
FROM voted_tags a JOIN voted_tags b USING (level, mbid) WHERE a.tag < b.tag GROUP BY ALL
