WITH standing AS (
    FROM user_actions WHERE kind IN ('follow', 'unfollow') AND user_id <> other_user_id
    QUALIFY bool_and(kind = 'follow') OVER (PARTITION BY user_id, other_user_id ORDER BY created DESC, action_id DESC)
), edges AS (
    SELECT s.user_id, other_user_id, a.user_name, b.user_name AS other_user_name,
           first(action_id ORDER BY s.created, action_id) AS action_id, min(s.created) AS since
    FROM standing s JOIN accounts a USING (user_id) JOIN accounts b ON b.user_id = other_user_id GROUP BY ALL
)
SELECT *, EXISTS (FROM edges WHERE user_id = e.other_user_id AND other_user_id = e.user_id) AS is_mutual,
       count(*) OVER (PARTITION BY user_id) AS following_count,
       count(*) OVER (PARTITION BY other_user_id) AS follower_count
FROM edges e
