, per_order AS (
    SELECT t.order_id,
           arg_min(t.is_declined, (t.attempted_at, t.txn_id)) AS first_declined,
           arg_min(CASE WHEN t.payment_method LIKE 'card_%' THEN 'card'
                        WHEN t.payment_method IN ('paynow', 'bank_transfer') THEN 'bank'
                        WHEN t.payment_method = 'grabpay' THEN 'wallet' ELSE 'unknown' END,
                   (t.attempted_at, t.txn_id)) AS family,
           min((t.attempted_at, t.txn_id)) AS first_at,
           max(CASE WHEN t.is_approved = 1 THEN (t.attempted_at, t.txn_id) END) AS last_approval_at
    FROM stg_transactions t
    WHERE t.order_id IN (SELECT order_id FROM stg_orders)
    GROUP BY t.order_id
)
SELECT family AS method_family, count(*) AS orders_first_declined,
       count(*) FILTER (WHERE last_approval_at > first_at) AS recovered_orders,
       CAST(count(*) FILTER (WHERE last_approval_at > first_at) AS DOUBLE) / count(*) AS recovery_rate
FROM per_order WHERE first_declined = 1
GROUP BY family
