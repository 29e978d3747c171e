-- uses: tag_votes
SELECT recording_mbid, source, tag, sum(votes)::BIGINT AS votes FROM tag_votes WHERE is_genre GROUP BY ALL
