-- uses: follow_graph, pin_history
SELECT f.user_id, row_number() OVER (PARTITION BY f.user_id ORDER BY created DESC, p.action_id DESC)::INT AS rank,
       p.action_id, other_user_name AS pinner_name, recording_msid, recording_mbid, created, pinned_until
FROM follow_graph f JOIN pin_history p ON p.user_id = other_user_id WHERE is_current QUALIFY rank <= 25
