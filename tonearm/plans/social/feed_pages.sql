-- uses: timeline_events, follow_graph, similar_users
WITH requests AS (
    SELECT action_id AS request_id, other_user_id AS reader_id, at_time, until_time,
           least(coalesce(item_count, 25), 1000) AS size, TIMESTAMPTZ '2025-02-10 00:00:00+00' AS now
    FROM user_actions WHERE kind = 'get_listens' AND other_user_id IN (SELECT user_id FROM accounts)
), sources(feed, span, reader_id, user_id) AS (
    SELECT 'activity', INTERVAL 336 HOURS, user_id, other_user_id FROM follow_graph
    UNION ALL SELECT 'following', INTERVAL 168 HOURS, user_id, other_user_id FROM follow_graph
    UNION ALL SELECT 'similar', INTERVAL 168 HOURS, user_id, other_user_id FROM similar_users
              WHERE other_user_id IN (SELECT user_id FROM accounts)
), windows AS (
    SELECT *, coalesce(until_time, at_time + span, now) AS ends,
           if(feed = 'activity', coalesce(at_time, ends - span), greatest(at_time, ends - span)) AS starts
    FROM requests JOIN sources USING (reader_id)
), heard AS (
    FROM windows JOIN (SELECT DISTINCT user_id, listened_at, recording_msid FROM listens) USING (user_id)
    WHERE listened_at > starts AND listened_at < ends
    QUALIFY feed <> 'activity'
         OR row_number() OVER (PARTITION BY request_id, feed, user_id ORDER BY listened_at DESC, recording_msid) <= 2
), events AS (
    SELECT request_id, size, 'activity' AS feed, kind, action_id AS event_action_id, actor_id, event_time, hidden
    FROM requests JOIN timeline_events USING (reader_id)
    WHERE (at_time IS NULL OR event_time > at_time) AND event_time < coalesce(until_time, now)
    UNION ALL
    SELECT request_id, size, feed, 'listen', NULL, user_id, listened_at, false FROM heard
    QUALIFY feed <> 'activity'
         OR row_number() OVER (PARTITION BY request_id, feed ORDER BY listened_at DESC, user_id, recording_msid) <= 10
)
SELECT request_id AS action_id, feed,
       row_number() OVER (PARTITION BY request_id, feed ORDER BY event_time DESC, event_action_id DESC, actor_id)::INT
           AS rank,
       kind, event_action_id, actor_id, event_time, hidden
FROM events QUALIFY rank <= size
