-- uses: artist_countries, artist_credit_bridge, recording_dimension, release_dimension, release_group_dimension
-- uses: recording_tags, current_feedback
SELECT 'artist_countries' AS table_name, count(*) AS row_count FROM artist_countries
UNION ALL SELECT 'artist_credit_bridge', count(*) FROM artist_credit_bridge
UNION ALL SELECT 'recording_dimension', count(*) FROM recording_dimension
UNION ALL SELECT 'release_dimension', count(*) FROM release_dimension
UNION ALL SELECT 'release_group_dimension', count(*) FROM release_group_dimension
UNION ALL SELECT 'recording_tags', count(*) FROM recording_tags
UNION ALL SELECT 'current_feedback', count(*) FROM current_feedback
