SELECT user_id, recording_mbid, max(listened_at) AS latest_listened_at FROM listens WHERE recording_mbid <> ''
GROUP BY ALL
