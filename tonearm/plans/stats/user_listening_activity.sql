-- uses: activity_buckets
SELECT stats_range, user_id, bucket_start, bucket_end, label,
       count(*) FILTER (listened_at BETWEEN bucket_start AND bucket_end) AS listen_count
FROM activity_buckets JOIN listens ON listened_at BETWEEN activity_from_ts AND to_ts
GROUP BY ALL
