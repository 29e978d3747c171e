-- uses: follow_graph, fortnight_listens
SELECT user_id, feed,
       row_number() OVER (PARTITION BY user_id, feed ORDER BY listened_at DESC, listener_id, recording_msid)::INT
           AS rank,
       listener_id, listened_at, recording_msid
FROM follow_graph JOIN fortnight_listens ON listener_id = other_user_id, (VALUES ('brief', 10), ('full', 25)) f(feed,
    size)
WHERE if(feed = 'brief', place <= 2, in_last_week) QUALIFY rank <= size
