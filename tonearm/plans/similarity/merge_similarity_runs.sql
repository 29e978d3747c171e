WITH runs(run_no, gap, arrived_before) AS (
    VALUES (1, 300, TIMESTAMPTZ '2025-01-01 00:00:00+00'), (2, 900, NULL), (3, 300, NULL)
), plays AS (
    SELECT run_no, gap, user_id, floor(epoch(listened_at)) AS second, recording_mbid,
           [id FOR id IN artist_credit_mbids IF id IS NOT NULL] AS credit,
           coalesce(floor(length_ms / 1000), 180) AS duration,
           row_number() OVER (PARTITION BY run_no, user_id ORDER BY second, recording_mbid, credit) AS play_no
    FROM listens LEFT JOIN recordings USING (recording_mbid), runs
    WHERE recording_mbid <> '' AND (created < arrived_before) IS NOT FALSE
      AND TIMESTAMPTZ '2025-02-10 00:00:00+00' BETWEEN listened_at AND listened_at + INTERVAL 7500 DAY
), gaps AS (
    SELECT *, second - lag(second + duration) OVER (PARTITION BY run_no, user_id ORDER BY play_no) AS idle FROM plays
), completed AS (
    SELECT *, count(*) FILTER (idle > gap) OVER history AS session_no
    FROM gaps WINDOW history AS (PARTITION BY run_no, user_id ORDER BY play_no) QUALIFY lead(idle) OVER history >= -30
), contributions AS (
    SELECT run_no, gap, user_id, a.recording_mbid AS mbid0, b.recording_mbid AS mbid1, least(2 * count(*), 5) AS weight
    FROM completed a JOIN completed b USING (run_no, gap, user_id, session_no)
    WHERE a.recording_mbid < b.recording_mbid AND NOT list_has_any(a.credit, b.credit)
    GROUP BY ALL
), edges AS (
    SELECT run_no, gap, mbid0, mbid1, sum(weight)::BIGINT AS score
    FROM contributions GROUP BY run_no, gap, mbid0, mbid1 HAVING score > 10
    QUALIFY rank() OVER (PARTITION BY run_no, mbid0 ORDER BY score DESC) <= 100
)
SELECT mbid0, mbid1, 'session_' || gap AS algorithm, arg_max(score, run_no) AS score, max(run_no) AS run_no
FROM edges GROUP BY mbid0, mbid1, gap
