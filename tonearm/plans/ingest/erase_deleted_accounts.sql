WITH judged AS (
    SELECT user_id, true AS is_listen, user_id NOT IN (SELECT user_id FROM accounts) AS removed FROM listens
    UNION ALL
    SELECT user_id, false,
           user_id NOT IN (SELECT user_id FROM accounts)
               AND kind IN ('feedback', 'rate', 'unrate', 'exclude', 'unexclude', 'pin', 'unpin', 'follow', 'unfollow',
                            'recommend', 'recommend_to', 'review', 'notify', 'hide', 'unhide')
           OR kind IN ('follow', 'unfollow') AND other_user_id IS NOT NULL
               AND other_user_id NOT IN (SELECT user_id FROM accounts)
    FROM user_actions
)
SELECT user_id, user_id NOT IN (SELECT user_id FROM accounts) AS is_deleted,
       count(*) FILTER (is_listen AND removed) AS removed_listens,
       count(*) FILTER (NOT is_listen AND removed) AS removed_actions,
       count(*) FILTER (is_listen AND NOT removed) AS kept_listens,
       count(*) FILTER (NOT is_listen AND NOT removed) AS kept_actions
FROM judged GROUP BY user_id
