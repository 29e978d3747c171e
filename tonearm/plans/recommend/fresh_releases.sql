-- uses: release_dimension
WITH fresh AS (
    SELECT release_group_mbid, release_mbid, release_name,
           try(make_date(g.first_year, first_month, first_day)) AS release_date, artist_name,
           list_sort(list_distinct(artist_mbids)) AS artist_mbids, primary_type,
           [kind FOR kind IN secondary_types IF kind IS NOT NULL][1] AS secondary_type,
           coalesce(list_sort(list_distinct([t.tag FOR t IN r.tags])), []) AS release_tags, caa_id
    FROM release_groups g JOIN releases r USING (release_group_mbid)
    JOIN release_dimension USING (release_mbid, release_group_mbid)
    WHERE abs(release_date - DATE '2025-02-10') <= 90
    QUALIFY 1 = row_number() OVER (PARTITION BY release_group_mbid ORDER BY release_id)
)
SELECT *, (SELECT count(*) FROM listens WHERE release_mbid = fresh.release_mbid) AS listen_count,
       count(*) OVER () AS total_count
FROM fresh
