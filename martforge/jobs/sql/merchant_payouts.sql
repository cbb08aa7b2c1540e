, feed_once AS (SELECT DISTINCT * FROM merchant_feed),
marked AS (
    SELECT *, CASE WHEN lag(feed_date) OVER w IS NULL OR lag(merchant_name) OVER w IS DISTINCT FROM merchant_name
                        OR lag(tier) OVER w IS DISTINCT FROM tier OR lag(commission_pct) OVER w IS DISTINCT FROM commission_pct
                   THEN 1 ELSE 0 END AS opens,
           row_number() OVER w AS place
    FROM feed_once WINDOW w AS (PARTITION BY merchant_id ORDER BY feed_date)
),
rates AS (
    SELECT merchant_id, commission_pct, CASE WHEN place = 1 THEN joined_date ELSE feed_date END AS valid_from,
           coalesce(lead(feed_date) OVER (PARTITION BY merchant_id ORDER BY feed_date), DATE '9999-12-31') AS ends_before
    FROM marked WHERE opens = 1
),
sold AS (
    SELECT DISTINCT e.order_id, e.line_no, e.merchant_id, CAST(e.ordered_at AS DATE) AS day, e.net_amount,
           coalesce(CAST(round(e.net_amount * r.commission_pct, 2) AS DECIMAL(18,2)), e.commission_amount) AS commission
    FROM order_lines_enriched e
    LEFT JOIN rates r ON r.merchant_id = e.merchant_id AND CAST(e.ordered_at AS DATE) >= r.valid_from
         AND (CAST(e.ordered_at AS DATE) < r.ends_before OR r.ends_before = DATE '9999-12-31')
    WHERE e.is_settled
),
sellers AS (
    SELECT order_id, merchant_id, sum(net_amount) AS net, CAST(greatest(sum(net_amount), 0) * 100 AS HUGEINT) AS weight
    FROM sold GROUP BY ALL
),
refunded AS (SELECT DISTINCT txn_id, order_id, CAST(attempted_at AS DATE) AS day, CAST(amount * 100 AS HUGEINT) AS cents
             FROM stg_transactions WHERE is_refund = 1),
ranked AS (
    SELECT r.*, s.merchant_id, s.weight, sum(s.weight) OVER t AS total, count(*) OVER t AS sellers,
           row_number() OVER (PARTITION BY r.txn_id ORDER BY s.net DESC, s.merchant_id) AS place
    FROM refunded r JOIN sellers s USING (order_id) WINDOW t AS (PARTITION BY r.txn_id)
),
cut AS (
    SELECT *, sign(cents) * CASE WHEN total = 0 THEN abs(cents) // sellers
                                 ELSE (abs(cents) * weight) // CAST(total AS HUGEINT) END AS share
    FROM ranked
),
shares AS (
    SELECT merchant_id, day, share + CASE WHEN place = 1 THEN cents - sum(share) OVER (PARTITION BY txn_id) ELSE 0 END AS cents FROM cut
),
entries AS (
    SELECT merchant_id, day, net_amount AS net, commission, 0 AS refund FROM sold
    UNION ALL SELECT merchant_id, day, 0, 0, CAST(cents AS DECIMAL(18,0)) * 0.01 FROM shares WHERE cents <> 0
)
SELECT merchant_id, CAST(date_trunc('month', day) AS DATE) AS payout_month, CAST(sum(net) AS DECIMAL(18,2)) AS net_revenue,
       CAST(sum(commission) AS DECIMAL(18,2)) AS commission, CAST(sum(refund) AS DECIMAL(18,2)) AS refunds,
       CAST(sum(net) - sum(commission) + sum(refund) AS DECIMAL(18,2)) AS payout
FROM entries GROUP BY ALL
