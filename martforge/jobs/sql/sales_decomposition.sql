, periods AS (
    SELECT CASE WHEN activity_date >= DATE '2026-06-16' THEN 'recent' ELSE 'prior' END AS period,
           carts_created, paid_orders, net_revenue
    FROM mart_funnel_daily WHERE activity_date >= DATE '2026-06-02'
), sums AS (
    SELECT period, CAST(sum(carts_created) AS BIGINT) AS carts_created,
           CAST(sum(paid_orders) AS BIGINT) AS paid_orders,
           CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue
    FROM periods GROUP BY period
)
SELECT p.period, coalesce(s.carts_created, 0) AS carts_created, coalesce(s.paid_orders, 0) AS paid_orders,
       coalesce(s.net_revenue, 0) AS net_revenue,
       CAST(s.paid_orders AS DOUBLE) / nullif(s.carts_created, 0) AS conversion,
       CAST(s.net_revenue AS DOUBLE) / nullif(s.paid_orders, 0) AS aov
FROM (VALUES ('prior'), ('recent')) p(period) LEFT JOIN sums s ON s.period = p.period
