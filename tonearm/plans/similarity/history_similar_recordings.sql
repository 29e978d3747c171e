-- uses: import_history_corpus
WITH plays AS (
    SELECT user_id, floor(epoch(listened_at)) AS second, recording_mbid,
           [id FOR id IN artist_credit_mbids IF id IS NOT NULL] AS credit,
           coalesce(floor(length_ms / 1000), 180) AS duration,
           row_number() OVER (PARTITION BY user_id ORDER BY second, recording_mbid, credit) AS play_no
    FROM import_history_corpus LEFT JOIN recordings USING (recording_mbid)
    WHERE recording_mbid <> ''
), gaps AS (
    SELECT *, second - lag(second + duration) OVER (PARTITION BY user_id ORDER BY play_no) AS idle FROM plays
), completed AS (
    SELECT *, count(*) FILTER (idle > 300) OVER history AS session_no
    FROM gaps WINDOW history AS (PARTITION BY user_id ORDER BY play_no) QUALIFY lead(idle) OVER history >= -30
), contributions AS (
    SELECT user_id, a.recording_mbid AS mbid0, b.recording_mbid AS mbid1, least(2 * count(*), 5) AS weight
    FROM completed a JOIN completed b USING (user_id, session_no)
    WHERE a.recording_mbid < b.recording_mbid AND NOT list_has_any(a.credit, b.credit)
    GROUP BY ALL
)
SELECT mbid0, mbid1, sum(weight)::BIGINT AS score, count(*) AS user_count
FROM contributions GROUP BY mbid0, mbid1 HAVING score > 10
QUALIFY rank() OVER (PARTITION BY mbid0 ORDER BY score DESC) <= 100
