-- uses: usable_covers, release_group_dimension
SELECT release_mbid, release_group_mbid, name AS release_name, artist_credit_name AS artist_name,
       coalesce([c.artist_mbid FOR c IN r.credits IF c.artist_mbid IS NOT NULL], []) AS artist_mbids,
       coalesce([c FOR c IN r.credits IF c.artist_mbid IS NOT NULL], []) AS credits, first_year,
       coalesce(own.caa_id, g.caa_id) AS caa_id,
       if(own.caa_id IS NULL, g.caa_release_mbid, release_mbid) AS caa_release_mbid
FROM releases r
JOIN release_group_dimension g USING (release_group_mbid)
LEFT JOIN usable_covers own USING (release_mbid, release_group_mbid)
QUALIFY 1 = row_number() OVER (PARTITION BY release_mbid ORDER BY ordering, own.caa_id)
