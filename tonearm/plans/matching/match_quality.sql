SELECT match_type, count(*) AS text_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent,
       (SELECT 100 * avg((match_type <> 'no_match')::INT) FROM track_texts) AS match_rate_percent
FROM track_texts WHERE match_type IS NOT NULL GROUP BY match_type
