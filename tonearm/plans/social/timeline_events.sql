-- uses: follow_graph
-- Every action on every reader's timeline, whenever it happened.
WITH actions AS (
    SELECT *, coalesce(recording_msid, mbid) IS NOT NULL AS has_track FROM user_actions
), circles AS (
    SELECT user_id AS reader_id, other_user_id AS user_id FROM follow_graph UNION SELECT user_id, user_id FROM accounts
), seen AS (
    SELECT reader_id, action_id FROM circles JOIN actions USING (user_id)
    WHERE kind IN ('recommend', 'pin') AND has_track OR kind = 'review' AND mbid IS NOT NULL
       OR action_id IN (SELECT action_id FROM follow_graph)
    UNION SELECT user_id, action_id FROM actions SEMI JOIN accounts USING (user_id)
          WHERE kind = 'notify' OR kind = 'recommend_to' AND has_track
    UNION SELECT accounts.user_id, action_id FROM actions JOIN accounts ON list_contains(entries, user_name)
          WHERE kind = 'recommend_to' AND has_track
), hides AS (
    SELECT user_id AS reader_id, ref_action_id AS action_id, last(kind ORDER BY created, a.action_id) = 'hide' AS hide
    FROM user_actions a WHERE kind IN ('hide', 'unhide') GROUP BY user_id, ref_action_id
)
SELECT reader_id, kind, action_id, user_id AS actor_id, created AS event_time,
       hide IS TRUE AND kind IN ('recommend', 'recommend_to', 'pin') AS hidden
FROM seen JOIN actions USING (action_id) LEFT JOIN hides USING (reader_id, action_id)
