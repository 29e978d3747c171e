SELECT action_id, user_id, recording_msid, mbid AS recording_mbid, body AS blurb, created,
       least(coalesce(until_time, created + INTERVAL 7 DAY), next_event) AS pinned_until,
       created <= TIMESTAMPTZ '2025-02-10 00:00:00+00' AND pinned_until > TIMESTAMPTZ '2025-02-10 00:00:00+00'
           AS is_current,
       count(*) OVER (PARTITION BY user_id) AS pin_count
FROM (
    SELECT *, lead(created) OVER (PARTITION BY user_id ORDER BY created, action_id) AS next_event
    FROM user_actions WHERE kind = 'unpin' OR kind = 'pin' AND coalesce(recording_msid, mbid) IS NOT NULL)
WHERE kind = 'pin'
