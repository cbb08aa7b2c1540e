, returned AS (SELECT DISTINCT order_id FROM fct_transactions WHERE is_refund = 1)
SELECT merchant_id, CAST(date_trunc('month', ordered_at) AS DATE) AS order_month,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN order_id IN (SELECT order_id FROM returned) THEN order_id END) AS returned_orders,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_revenue,
       CAST(sum(CASE WHEN order_id IN (SELECT order_id FROM returned) THEN net_amount ELSE 0 END) AS DECIMAL(18,2)) AS returned_revenue
FROM order_lines_enriched WHERE is_settled GROUP BY ALL
