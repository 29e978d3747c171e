SELECT recording_msid,
       CASE WHEN match_type IS NULL THEN if(plays > 0, 'new', NULL)
            WHEN epoch_us(last_updated) = 0 THEN 'stale'
            WHEN check_again <= TIMESTAMPTZ '2025-02-10 00:00:00+00' THEN 'retry'
            WHEN recording_mbid IS NULL AND check_again IS NULL THEN 'unscheduled' END AS reason,
       coalesce(plays, 0) AS listen_count
FROM track_texts LEFT JOIN (SELECT recording_msid, count(*) AS plays FROM listens GROUP BY ALL) USING (recording_msid)
WHERE reason IS NOT NULL
