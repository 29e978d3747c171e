SELECT dump_type, user_id, user_name, date_trunc('second', listened_at) AS listened_at, recording_msid, artist_name,
       recording_name AS track_name, release_name
FROM listens l JOIN accounts USING (user_id), (VALUES ('full'), ('incremental')) dumps(dump_type)
WHERE if(
    dump_type = 'full', l.listened_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00',
    l.created > TIMESTAMPTZ '2025-02-01 00:00:00+00' AND l.created <= TIMESTAMPTZ '2025-02-10 00:00:00+00')
