WITH counts AS (
    SELECT user_id, recording_mbid, count(*) AS plays FROM listens
    WHERE recording_mbid <> '' AND listened_at >= (
        SELECT start - to_days(day(start) - 1) FROM (SELECT max(listened_at) - INTERVAL 365 DAY AS start FROM listens))
    GROUP BY user_id, recording_mbid QUALIFY sum(count(*)) OVER (PARTITION BY user_id) > 50
), moments AS (
    SELECT user_id, (SELECT count(DISTINCT recording_mbid) FROM counts) AS n, sum(plays) AS total,
           sum(plays * plays) AS squares
    FROM counts GROUP BY user_id
), correlations AS (
    SELECT d.user_id, other_user_id,
           (a.n * dot - a.total * b.total)
               / nullif(sqrt((a.n * a.squares - a.total * a.total) * (b.n * b.squares - b.total * b.total)), 0)
               AS similarity
    FROM (
        SELECT a.user_id, b.user_id AS other_user_id, sum(a.plays * b.plays) AS dot
        FROM counts a JOIN counts b USING (recording_mbid) WHERE a.user_id <> b.user_id GROUP BY ALL) d
    JOIN moments a ON a.user_id = d.user_id JOIN moments b ON b.user_id = other_user_id
)
SELECT user_id, other_user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, other_user_id)::INT AS rank,
       similarity
FROM correlations WHERE similarity >= 0 QUALIFY rank <= 25
