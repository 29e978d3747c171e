-- uses: listens_by_range
WITH counts AS (
    SELECT stats_range, artist_mbid, name, user_id, count(*) AS listen_count
    FROM (SELECT *, unnest(sent_artists) AS artist_mbid FROM listens_by_range) JOIN artists USING (artist_mbid)
    WHERE stats_range <> '2024'
    GROUP BY ALL
)
SELECT stats_range, artist_mbid, row_number() OVER (audience ORDER BY listen_count DESC, user_id DESC)::INT AS rank,
       name AS artist_name, user_id, listen_count, (sum(listen_count) OVER audience)::BIGINT AS total_listen_count,
       count(*) OVER audience AS total_user_count
FROM counts
WINDOW audience AS (PARTITION BY stats_range, artist_mbid)
QUALIFY rank <= 9
