SELECT action_id, kind, recording_msid, coalesce(mbid, t.recording_mbid) AS recording_mbid,
       mbid IS NULL AND t.recording_mbid IS NOT NULL AS was_filled,
       CASE WHEN r.name IS NOT NULL THEN 'catalog' WHEN t.track_name IS NOT NULL THEN 'submitted' ELSE 'none' END
           AS name_source,
       coalesce(r.name, t.track_name) AS track_name, coalesce(artist_credit_name, t.artist_name) AS artist_name
FROM user_actions LEFT JOIN track_texts t USING (recording_msid)
LEFT JOIN recordings r ON r.recording_mbid = coalesce(mbid, t.recording_mbid)
WHERE (kind IN ('pin', 'recommend', 'recommend_to') OR kind = 'feedback' AND score IN (-1, 0, 1))
  AND coalesce(recording_msid, mbid) IS NOT NULL
