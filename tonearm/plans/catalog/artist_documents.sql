-- uses: album_artists, artist_urls, voted_tags, release_group_dimension
WITH albums AS (
    SELECT artist_mbid, list(
        struct_pack(
            release_group_mbid, name, artist_credit_name, primary_type,
            secondary_types := coalesce([kind FOR kind IN secondary_types IF kind IS NOT NULL], []), first_year, caa_id)
        ORDER BY first_year, first_month, first_day, release_group_mbid) AS entries
    FROM album_artists JOIN release_groups USING (release_group_mbid)
    JOIN (SELECT release_group_mbid, caa_id FROM release_group_dimension) USING (release_group_mbid)
    GROUP BY ALL
), tagged AS (
    SELECT mbid AS artist_mbid, list(struct_pack(tag, votes, is_genre) ORDER BY tag, votes, is_genre) AS entries
    FROM voted_tags WHERE level = 'artist' GROUP BY ALL
)
SELECT artist_mbid, artists.name, artist_type, begin_year, end_year, areas.name AS area_name, urls,
       coalesce(tagged.entries, []) AS tags, coalesce(albums.entries, []) AS release_groups
FROM artists JOIN artist_urls USING (artist_mbid) LEFT JOIN areas USING (area_id)
LEFT JOIN tagged USING (artist_mbid) LEFT JOIN albums USING (artist_mbid)
