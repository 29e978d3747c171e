WITH requests AS (
    FROM user_actions
    WHERE kind = 'purge_listens' OR kind = 'delete_listen' AND recording_msid IS NOT NULL AND at_time IS NOT NULL
), marked AS (
    SELECT *, EXISTS (
        FROM requests r WHERE r.user_id = l.user_id AND if(
            kind = 'purge_listens', l.created <= r.created,
            r.recording_msid = l.recording_msid AND at_time = listened_at)) AS removed
    FROM listens l
)
SELECT user_id, count(*) FILTER (removed) AS removed_rows,
       count(DISTINCT (listened_at, recording_msid)) FILTER (NOT removed) AS listen_count,
       min(listened_at) FILTER (NOT removed) AS min_listened_at, max(listened_at) FILTER (NOT removed)
           AS max_listened_at
FROM (SELECT DISTINCT user_id FROM requests) LEFT JOIN marked USING (user_id) GROUP BY user_id
