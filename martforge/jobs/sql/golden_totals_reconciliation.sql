, t AS (
    SELECT round(sum(net_amount) FILTER (WHERE is_settled), 2) AS settled_net,
           count(DISTINCT order_id) FILTER (WHERE is_settled) AS settled_orders,
           count(*) FILTER (WHERE is_settled) AS rows_settled, count(*) AS rows_all,
           sum(net_amount) AS all_net
    FROM fct_order_items
), c AS (
    SELECT count(*) FILTER (WHERE is_converted) AS converted, count(*) AS carts FROM fct_carts
), h AS (
    SELECT hour_24, sum(attempts) AS attempts FROM v_hour_of_day GROUP BY hour_24
    ORDER BY attempts DESC, hour_24 LIMIT 1
)
SELECT 'settled_net_revenue' AS metric_name, CAST(settled_net AS DOUBLE) AS value FROM t
UNION ALL SELECT 'settled_orders', settled_orders FROM t
UNION ALL SELECT 'aov', round(settled_net / nullif(settled_orders, 0), 2) FROM t
UNION ALL SELECT 'fact_rows_settled', rows_settled FROM t
UNION ALL SELECT 'fact_rows_all', rows_all FROM t
UNION ALL SELECT 'cart_conversion_pct', 100.0 * converted / nullif(carts, 0) FROM c
UNION ALL SELECT 'peak_hour', (SELECT hour_24 FROM h)
UNION ALL SELECT 'peak_hour_attempts', coalesce((SELECT attempts FROM h), 0)
UNION ALL SELECT 'overstatement_pct', 100.0 * CAST(all_net - settled_net AS DOUBLE) / nullif(CAST(settled_net AS DOUBLE), 0) FROM t
