WITH given AS (
    FROM user_actions WHERE kind = 'feedback' AND score IN (-1, 0, 1) AND coalesce(recording_msid, mbid) IS NOT NULL
)
SELECT action_id, user_id, recording_msid, mbid AS recording_mbid, score, created
FROM given g
WHERE score <> 0 AND NOT EXISTS (
    FROM given later
    WHERE later.user_id = g.user_id AND (later.recording_msid = g.recording_msid OR later.mbid = g.mbid)
      AND (later.created, later.action_id) > (g.created, g.action_id))
