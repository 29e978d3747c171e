-- uses: feedback_entries
SELECT if(user_id IS NULL, 'recording', 'user') AS scope, user_id, recording_mbid, feedback_kind, feedback,
       count(*) AS entry_count, max(created) AS latest_created,
       list(action_id ORDER BY created DESC, action_id DESC)[:25] AS newest_action_ids
FROM feedback_entries
GROUP BY feedback_kind, feedback, GROUPING SETS (user_id, recording_mbid)
HAVING user_id IS NOT NULL OR recording_mbid IS NOT NULL
