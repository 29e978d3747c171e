-- uses: artist_credit_bridge
SELECT artist_mbid, list_sort(list(DISTINCT artist_credit_id)) AS artist_credit_ids
FROM artist_credit_bridge GROUP BY ALL
