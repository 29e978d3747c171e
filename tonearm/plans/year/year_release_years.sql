SELECT user_id, first_year AS release_year, count(*) AS listen_count
FROM listens JOIN releases USING (release_mbid) JOIN release_groups USING (release_group_mbid)
WHERE year(listened_at) = 2024 AND first_year IS NOT NULL
GROUP BY ALL
