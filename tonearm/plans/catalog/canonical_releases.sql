WITH options AS (
    SELECT release_mbid, release_id, g.artist_credit_id, g.name, g.artist_credit_name = 'Various Artists' AS various,
           coalesce(list_position(['Album', 'Single', 'EP', 'Other', 'Broadcast'], primary_type), 6) AS primary_no,
           if(kind IS NULL, 0,
              coalesce(list_position(['Soundtrack', 'Remix', 'Demo', 'Live', 'Compilation', 'DJ-mix'], kind), 7))
               AS secondary_no,
           primary_no > 3 OR secondary_no > 0 AS unusual,
           list_position(['CD', 'SACD', 'Digital Media', 'DVD', 'Blu-ray', 'Vinyl', 'Cassette'], medium.medium_format)
               AS format_no,
           date_year * 10000 + coalesce(date_month, 12) * 100 + coalesce(date_day, 28) AS issued, country
    FROM (SELECT release_mbid, release_id, release_group_mbid, unnest(media) AS medium FROM releases)
    JOIN release_groups g USING (release_group_mbid)
    LEFT JOIN (FROM (SELECT release_group_mbid, unnest(secondary_types) AS kind FROM release_groups)
        WHERE kind NOT NULL)
        USING (release_group_mbid)
    LEFT JOIN (FROM (SELECT release_mbid, unnest(issues, recursive := true) FROM releases) WHERE country NOT NULL)
        USING (release_mbid)
    WHERE medium IS NOT NULL
), places AS (
    SELECT release_mbid, row_number() OVER (
        ORDER BY various, unusual, primary_no, secondary_no, format_no, issued, country, artist_credit_id, name,
                 release_id) AS place
    FROM options
), ranks AS (
    SELECT release_mbid, row_number() OVER (ORDER BY min(place)) AS release_rank FROM places GROUP BY release_mbid
)
SELECT release_mbid, release_group_mbid, release_rank,
       arg_min(release_mbid, release_rank) OVER (PARTITION BY release_group_mbid) AS canonical_release_mbid
FROM releases LEFT JOIN ranks USING (release_mbid)
