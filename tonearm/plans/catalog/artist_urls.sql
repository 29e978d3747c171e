-- Each artist's links that have not ended.
SELECT artist_mbid, coalesce(list_sort(list_distinct([l.url FOR l IN links IF l.ended IS NOT TRUE])), []) AS urls
FROM artists
