-- uses: follow_graph
WITH clocks AS (
    SELECT run_at, user_id, timezone(coalesce(zones.name, 'GMT'), run_at) AS wall
    FROM accounts LEFT JOIN pg_timezone_names() zones ON zones.name = timezone_name,
         range(TIMESTAMPTZ '2025-02-09 00:00:00+00', TIMESTAMPTZ '2025-02-11 00:00:00+00', INTERVAL 1 HOUR) runs(run_at)
)
SELECT run_at, cadence, user_id, strftime(wall, '%Y-%m-%d %a') AS date_label
FROM clocks, (VALUES ('weekly'), ('daily')) cadences(cadence)
WHERE hour(wall) = 0 AND if(
    cadence = 'weekly', isodow(wall) = 1, user_id IN (SELECT user_id FROM follow_graph
        WHERE other_user_name = 'mix-bot'))
