-- uses: activity_buckets
SELECT stats_range, bucket_start, bucket_end, label, count(user_id) AS listen_count
FROM activity_buckets LEFT JOIN listens ON listened_at BETWEEN bucket_start AND least(bucket_end, to_ts)
GROUP BY ALL
