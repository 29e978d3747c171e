-- uses: usable_covers
SELECT release_group_mbid, name AS release_group_name, artist_credit_name AS artist_name,
       coalesce([c.artist_mbid FOR c IN g.credits IF c.artist_mbid IS NOT NULL], []) AS artist_mbids,
       coalesce([c FOR c IN g.credits IF c.artist_mbid IS NOT NULL], []) AS credits,
       first_year, caa_id, release_mbid AS caa_release_mbid
FROM release_groups g
LEFT JOIN usable_covers USING (release_group_mbid)
LEFT JOIN (SELECT release_mbid, unnest(issues, recursive := true) FROM releases) USING (release_mbid)
QUALIFY 1 = row_number() OVER (
    PARTITION BY release_group_mbid
    ORDER BY release_mbid IS DISTINCT FROM cover_release_mbid, date_year, date_month, date_day, ordering, caa_id,
             release_mbid)
