WITH RECURSIVE located AS (
    SELECT area_id, alpha2, alpha3, 0 AS depth FROM areas WHERE alpha2 IS NOT NULL
    UNION ALL
    SELECT child.area_id, parent.alpha2, parent.alpha3, depth + 1
    FROM areas child JOIN located parent ON child.parent_id = parent.area_id
    WHERE child.alpha2 IS NULL
)
SELECT artist_mbid, name, alpha2, alpha3, depth FROM artists LEFT JOIN located USING (area_id)
