-- Standing feedback and ratings in one table.
-- uses: current_feedback
SELECT action_id, user_id, 'recording' AS feedback_kind, recording_msid, recording_mbid, score::VARCHAR AS feedback,
       created
FROM current_feedback
UNION ALL
SELECT action_id, user_id, 'recommendation', NULL, mbid, label, created
FROM user_actions
WHERE mbid IS NOT NULL
  AND (kind = 'unrate' OR kind = 'rate' AND label IN ('like', 'love', 'dislike', 'hate', 'bad_recommendation'))
QUALIFY kind = 'rate' AND 1 = row_number() OVER (PARTITION BY user_id, mbid ORDER BY created DESC, action_id DESC)
