SELECT CAST(round(sum(net_amount), 2) AS DECIMAL(18,2)) AS net_revenue,
       count(DISTINCT order_id) AS settled_orders,
       CAST(round(sum(net_amount) / nullif(count(DISTINCT order_id), 0), 2) AS DOUBLE) AS aov,
       count(*) AS fact_rows
FROM fct_order_items WHERE is_settled
