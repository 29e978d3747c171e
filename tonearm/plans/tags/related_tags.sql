-- uses: tag_cooccurrence, tag_usage
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score DESC, related_tag)::INT AS rank, related_tag, score
FROM (SELECT unnest([tag0, tag1]) AS tag, unnest([tag1, tag0]) AS related_tag, score FROM tag_cooccurrence)
WHERE score >= 5 AND related_tag IN (SELECT tag FROM tag_usage WHERE popular_uses = 0)
QUALIFY rank <= 50
