-- Catalog and submitted names without case, accents, spaces or punctuation. DuckDB has no NFKD; stripping accents
-- and narrowing full-width forms gives the same for every script but Hangul and for all but rare signs.
SELECT name, regexp_replace(lower(strip_accents(narrowed)), '[^\p{L}\p{N}_]', '', 'g') AS folded
FROM (
    SELECT name, array_to_string(
               [if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c) FOR c IN string_split(name, '')], ''
           ) AS narrowed
    FROM (
        SELECT unnest([name, artist_credit_name]) AS name FROM recordings
        UNION SELECT name FROM releases
        UNION SELECT unnest([artist_name, track_name, release_name]) FROM track_texts))
