-- uses: current_feedback
SELECT * FROM (
    SELECT user_id, 'listens' AS section,
           row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, recording_msid) - 1 AS position,
           listened_at AS event_time, recording_msid, min(nullif(recording_mbid, '')) AS recording_mbid,
           NULL::INT AS score
    FROM listens GROUP BY user_id, listened_at, recording_msid
    UNION ALL
    SELECT user_id, 'feedback', row_number() OVER (PARTITION BY user_id ORDER BY created DESC, action_id DESC) - 1,
           created, recording_msid, recording_mbid, score
    FROM current_feedback)
SEMI JOIN accounts USING (user_id)
WHERE user_id IN (SELECT user_id FROM user_actions WHERE kind = 'export_data')
