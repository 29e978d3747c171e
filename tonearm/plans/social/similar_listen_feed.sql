-- uses: similar_users, fortnight_listens
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, listener_id, recording_msid)::INT
    AS rank,
       listener_id, listened_at, recording_msid, similarity
FROM (SELECT * EXCLUDE (rank) FROM similar_users) JOIN fortnight_listens ON listener_id = other_user_id
WHERE in_last_week AND user_id IN (SELECT user_id FROM accounts) AND listener_id IN (SELECT user_id FROM accounts)
QUALIFY rank <= 25
