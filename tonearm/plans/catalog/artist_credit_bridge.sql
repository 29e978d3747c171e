WITH lists AS (
    SELECT artist_credit_id, [c FOR c IN credits IF c.artist_mbid IS NOT NULL] AS entries
    FROM (
        SELECT artist_credit_id, credits FROM recordings
        UNION ALL SELECT artist_credit_id, credits FROM releases
        UNION ALL SELECT artist_credit_id, credits FROM release_groups)
), bridge AS (
    SELECT artist_credit_id, (generate_subscripts(entries, 1) - 1)::INT AS position,
           unnest(entries, recursive := true)
    FROM lists
)
SELECT *, count(DISTINCT artist_credit_id) OVER (PARTITION BY artist_mbid) AS artist_credit_count
FROM (SELECT DISTINCT * FROM bridge) SEMI JOIN artists USING (artist_mbid)
