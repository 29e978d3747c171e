-- Listens per range, user and artist, and whether the row may be shown.
-- uses: listens_by_range
WITH credited AS (
    SELECT *, unnest(if(sent_artists = [], [NULL], sent_artists)) AS artist_mbid FROM listens_by_range
)
SELECT stats_range, user_id, min(coalesce(name, c.artist_name)) AS artist_name, artist_mbid, count(*) AS listen_count,
       min(coalesce(name, c.artist_name)) <> ''
       AND regexp_full_match(replace(artist_mbid, '-', ''), '(urn:uuid:)?[{]*[0-9a-fA-F]{32}[}]*') IS NOT FALSE AS shown
FROM credited c LEFT JOIN artists USING (artist_mbid)
GROUP BY stats_range, user_id, artist_mbid, lower(coalesce(name, c.artist_name))
