SELECT dump_type, table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM (
    SELECT 'public' AS dump_type, 'accounts' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT user_id, user_name, created FROM accounts)
    UNION ALL BY NAME
    SELECT 'public' AS dump_type, 'track_texts' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM track_texts
    UNION ALL BY NAME
    SELECT 'private' AS dump_type, 'accounts' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM accounts
    UNION ALL BY NAME
    SELECT 'private' AS dump_type, 'playlists' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM playlists
) UNPIVOT (counts FOR column_name IN (COLUMNS(* EXCLUDE (dump_type, table_name))))
