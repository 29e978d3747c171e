-- The distinct artists that each album credits.
SELECT DISTINCT release_group_mbid, unnest([c.artist_mbid FOR c IN credits IF c.artist_mbid IS NOT NULL]) AS artist_mbid
FROM release_groups
