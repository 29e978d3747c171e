-- uses: timeline_events, following_listen_feeds
WITH events AS (
    SELECT *, NULL AS listen_rank FROM timeline_events WHERE event_time < TIMESTAMPTZ '2025-02-10 00:00:00+00'
    UNION ALL
    SELECT user_id, 'listen', NULL, listener_id, listened_at, false, rank
    FROM following_listen_feeds WHERE feed = 'brief'
)
SELECT reader_id AS user_id,
       row_number() OVER (PARTITION BY reader_id ORDER BY event_time DESC, action_id DESC, listen_rank)::INT AS rank,
       kind, action_id, actor_id, event_time, hidden
FROM events QUALIFY rank <= 25
