, s AS (
    SELECT activity_date, CAST(round(sum(net_revenue), 2) AS DECIMAL(18,2)) AS net_revenue,
           count(DISTINCT order_id) AS orders,
           CAST(sum(net_revenue) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS aov
    FROM v_sales_line WHERE is_paid GROUP BY activity_date
), p AS (
    SELECT activity_date, CAST(sum(is_declined) AS DOUBLE) / count(*) AS decline_rate,
           CAST(sum(is_approved) AS DOUBLE) / count(*) AS approval_rate,
           coalesce(CAST(sum(attempt_amount) FILTER (WHERE is_approved = 1 OR is_refund = 1) AS DECIMAL(18,2)), 0) AS settled_amount
    FROM v_payment_attempt GROUP BY activity_date
), c AS (
    SELECT activity_date, CAST(count(*) FILTER (WHERE is_converted) AS DOUBLE) / count(*) AS cart_conversion_rate,
           CAST(sum(abandoned_value) AS DECIMAL(18,2)) AS abandoned_value
    FROM v_cart GROUP BY activity_date
), d AS (
    SELECT activity_date FROM s UNION SELECT activity_date FROM p UNION SELECT activity_date FROM c
)
SELECT d.activity_date, s.net_revenue, s.orders, s.aov, p.decline_rate, p.approval_rate,
       p.settled_amount, c.cart_conversion_rate, c.abandoned_value
FROM d
LEFT JOIN s ON s.activity_date IS NOT DISTINCT FROM d.activity_date
LEFT JOIN p ON p.activity_date IS NOT DISTINCT FROM d.activity_date
LEFT JOIN c ON c.activity_date IS NOT DISTINCT FROM d.activity_date
