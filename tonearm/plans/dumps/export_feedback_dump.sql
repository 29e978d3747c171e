-- uses: feedback_entries
SELECT action_id, feedback_kind, f.created::DATE AS dump_day, user_name, recording_msid, recording_mbid, feedback,
       f.created
FROM feedback_entries f JOIN accounts USING (user_id)
