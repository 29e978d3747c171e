-- uses: listens_by_range, release_group_dimension
WITH favorites AS (
    SELECT user_id, sent_artists FROM listens_by_range WHERE stats_range = '2024' AND sent_artists <> []
    GROUP BY user_id, sent_artists
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, sent_artists) <= 50
)
SELECT DISTINCT user_id, release_group_mbid, release_group_name, artist_name, caa_id
FROM favorites JOIN release_group_dimension ON list_has_any(sent_artists, artist_mbids)
WHERE first_year = 2024
