-- uses: current_feedback
SELECT played.*, coalesce(by_mbid.score, by_msid.score, 0) AS score
FROM (SELECT DISTINCT user_id, recording_msid, nullif(recording_mbid, '') AS recording_mbid FROM listens) played
LEFT JOIN current_feedback by_mbid USING (user_id, recording_mbid)
LEFT JOIN current_feedback by_msid ON by_msid.user_id = played.user_id AND by_msid.recording_msid =
    played.recording_msid
