WITH donations AS (
    SELECT user_id, created, payment.currency, payment.amount_cents + payment.fee_cents AS cents,
           greatest(ceil(floor(epoch(TIMESTAMPTZ '2025-02-10 00:00:00+00' - created) / 86400) / 30), 1) AS months
    FROM user_actions
    WHERE kind = 'donate' AND created >= TIMESTAMPTZ '2024-02-10 00:00:00+00' AND payment.anonymous IS NOT TRUE
)
SELECT user_id, currency, user_name, sum(cents)::BIGINT AS total_cents, max(d.created) AS latest_at,
       bool_or(cents / months >= 500) AS has_badge,
       row_number() OVER (ORDER BY total_cents DESC, user_id, currency) AS total_rank,
       row_number() OVER (ORDER BY latest_at DESC, user_id, currency) AS recent_rank
FROM donations d LEFT JOIN accounts USING (user_id)
WHERE cents IS NOT NULL AND currency IS NOT NULL GROUP BY user_id, currency, user_name
