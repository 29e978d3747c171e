-- Listens per range, user and release, and whether the row may be shown.
-- uses: listens_by_range, release_dimension
WITH resolved AS (
    SELECT stats_range, user_id, coalesce(d.release_name, l.release_name) AS title, nullif(release_mbid, '')
        AS release_mbid,
           coalesce(d.artist_name, l.artist_name) AS artist, coalesce(d.artist_mbids, sent_artists) AS artist_mbids,
           caa_id
    FROM listens_by_range l
    LEFT JOIN release_dimension d USING (release_mbid)
)
SELECT stats_range, user_id, min(title) AS release_name, release_mbid, min(artist) AS artist_name,
       artist_mbids, caa_id, count(*) AS listen_count,
       [id FOR id IN artist_mbids || [release_mbid]
        IF NOT regexp_full_match(replace(id, '-', ''), '(urn:uuid:)?[{]*[0-9a-fA-F]{32}[}]*')] = [] AS shown
FROM resolved
WHERE title <> ''
GROUP BY stats_range, user_id, lower(title), lower(artist), release_mbid, artist_mbids, caa_id
