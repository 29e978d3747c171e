-- Each user's current match for a text, and when they first matched it.
SELECT user_id, recording_msid, last(mbid ORDER BY created, action_id) AS recording_mbid, min(created) AS voted
FROM user_actions WHERE kind = 'map_text' AND recording_msid IS NOT NULL AND mbid IS NOT NULL GROUP BY ALL
