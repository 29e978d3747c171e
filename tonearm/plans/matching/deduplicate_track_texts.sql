SELECT recording_msid, first(recording_msid) OVER equals AS original_msid,
       original_msid <> recording_msid AS is_redirect,
       track_name, artist_name, release_name, track_number, duration_ms, first(submitted) OVER equals AS submitted,
       count(*) OVER equals AS msid_count
FROM track_texts
WINDOW equals AS (
    PARTITION BY track_name, artist_name, release_name, track_number, duration_ms
    ORDER BY submitted NULLS LAST, recording_msid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
