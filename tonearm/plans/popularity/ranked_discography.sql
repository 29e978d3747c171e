-- uses: album_artists, popularity_datasets
WITH albums AS (
    SELECT artist_mbid, release_group_mbid, name, try(make_date(first_year, first_month, first_day)) AS release_date,
           coalesce(listen_count, 0) AS listen_count, coalesce(user_count, 0) AS user_count
    FROM album_artists SEMI JOIN artists USING (artist_mbid) JOIN release_groups USING (release_group_mbid)
    LEFT JOIN popularity_datasets ON corpus = 'pooled' AND entity = 'release_group' AND mbid = release_group_mbid
)
SELECT artist_mbid, release_group_mbid,
       row_number() OVER (
           PARTITION BY artist_mbid ORDER BY listen_count DESC, release_date DESC, release_group_mbid)::INT AS rank,
       name, release_date, listen_count, user_count
FROM albums
