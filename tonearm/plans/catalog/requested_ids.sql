-- One row per id of each bulk lookup.
SELECT action_id, user_id, (generate_subscripts(ids, 1) - 1)::INT AS position, label AS entity, unnest(ids) AS mbid
FROM (SELECT *, [id FOR id IN entries IF id IS NOT NULL] AS ids FROM user_actions)
WHERE kind = 'lookup' AND label IN ('artist', 'release', 'recording')
