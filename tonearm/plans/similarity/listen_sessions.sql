WITH plays AS (
    SELECT user_id, date_trunc('second', listened_at) AS listened_at, recording_msid, l.recording_mbid,
           coalesce(floor(coalesce(length_ms, duration_ms) / 1000), 180)::BIGINT AS duration,
           row_number() OVER (
               PARTITION BY user_id ORDER BY date_trunc('second', listened_at), l.recording_mbid, recording_msid
           ) AS play_no
    FROM listens l LEFT JOIN recordings USING (recording_mbid) LEFT JOIN track_texts USING (recording_msid)
), gaps AS (
    SELECT *, (epoch(listened_at) - lag(epoch(listened_at) + duration) OVER history)::BIGINT AS idle
    FROM plays WINDOW history AS (PARTITION BY user_id ORDER BY play_no)
)
SELECT user_id, play_no, listened_at, recording_msid, recording_mbid, duration, idle,
       count(*) FILTER (idle > 300) OVER so_far AS session_no, lead(idle) OVER so_far < -30 AS skipped
FROM gaps WINDOW so_far AS (PARTITION BY user_id ORDER BY play_no)
