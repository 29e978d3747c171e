-- uses: listens_by_range, release_group_dimension
WITH counts AS (
    SELECT stats_range, release_group_mbid, user_id, count(*) AS listen_count
    FROM listens_by_range JOIN releases USING (release_mbid)
    WHERE stats_range <> '2024'
    GROUP BY ALL
)
SELECT stats_range, release_group_mbid,
       row_number() OVER (audience ORDER BY listen_count DESC, user_id DESC)::INT AS rank, release_group_name,
       artist_name, caa_id, user_id, listen_count, (sum(listen_count) OVER audience)::BIGINT AS total_listen_count,
       count(*) OVER audience AS total_user_count
FROM counts JOIN release_group_dimension USING (release_group_mbid)
WINDOW audience AS (PARTITION BY stats_range, release_group_mbid)
QUALIFY rank <= 9
