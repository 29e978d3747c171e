-- uses: recording_credits
WITH weighted AS (
    SELECT *, list(artist_mbid ORDER BY place) OVER (PARTITION BY recording_mbid) AS credit,
           if(bool_or(join_phrase IN ('feat.', 'ft.', 'featuring', 'duet with', 'ｆｅａｔ.', 'ｆｅａｔｕｒｉｎｇ', 'συμμ.',
                                      'συμμετέχει')) OVER (PARTITION BY recording_mbid ORDER BY place), 0.25, 1)
                                          AS share
    FROM recording_credits
), plays AS (
    SELECT user_id, floor(epoch(listened_at)) AS second, artist_mbid, credit, share,
           coalesce(floor(length_ms / 1000), 180) AS duration,
           row_number() OVER (PARTITION BY user_id ORDER BY second, recording_mbid, place) AS play_no
    FROM listens JOIN recordings USING (recording_mbid) JOIN weighted USING (recording_mbid)
    WHERE recording_mbid <> '' AND listens.artist_credit_id IS NOT NULL
      AND TIMESTAMPTZ '2025-02-10 00:00:00+00' BETWEEN listened_at AND listened_at + INTERVAL 7500 DAY
), gaps AS (
    SELECT *, second - lag(second + duration) OVER (PARTITION BY user_id ORDER BY play_no) AS idle FROM plays
), completed AS (
    SELECT *, count(*) FILTER (idle > 300) OVER history AS session_no
    FROM gaps WINDOW history AS (PARTITION BY user_id ORDER BY play_no) QUALIFY lead(idle) OVER history >= -30
), contributions AS (
    SELECT user_id, a.artist_mbid AS mbid0, b.artist_mbid AS mbid1, least(sum(2 * a.share * b.share), 5) AS weight
    FROM completed a JOIN completed b USING (user_id, session_no)
    WHERE a.artist_mbid < b.artist_mbid AND a.credit <> b.credit
    GROUP BY ALL
)
SELECT mbid0, mbid1, floor(sum(weight))::BIGINT AS score
FROM contributions GROUP BY mbid0, mbid1 HAVING score > 10
QUALIFY rank() OVER (PARTITION BY mbid0 ORDER BY score DESC) <= 100
