SELECT user_id, label AS entity, mbid, until_time, count(*) OVER (PARTITION BY user_id) AS total_count
FROM (
    FROM user_actions
    WHERE kind IN ('exclude', 'unexclude') AND mbid IS NOT NULL
      AND label IN ('artist', 'release', 'release_group', 'recording')
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, label, mbid ORDER BY created DESC, action_id DESC))
WHERE kind = 'exclude' AND (until_time IS NULL OR until_time > TIMESTAMPTZ '2025-02-10 00:00:00+00')
