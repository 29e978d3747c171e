-- The mean color of every decodable cover.
WITH images AS (
    SELECT release_mbid, cover.*, [p FOR p IN cover.pixels IF p IS NOT NULL] AS levels
    FROM (SELECT release_mbid, generate_subscripts(covers, 1) AS place, unnest(covers) AS cover FROM releases)
    WHERE cover.caa_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY release_mbid, cover.caa_id ORDER BY place)
), samples AS (
    SELECT release_mbid, caa_id, is_front, uploaded, channels, generate_subscripts(levels, 1) % 3 AS channel,
           unnest(levels) AS level
    FROM images WHERE channels IN (1, 3) AND len(levels) % channels = 0
)
SELECT release_mbid, caa_id, is_front, uploaded,
       floor(avg(level) FILTER (channels = 1 OR channel = 1) + 0.5)::INT AS red,
       floor(avg(level) FILTER (channels = 1 OR channel = 2) + 0.5)::INT AS green,
       floor(avg(level) FILTER (channels = 1 OR channel = 0) + 0.5)::INT AS blue
FROM samples GROUP BY ALL
