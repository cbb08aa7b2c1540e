, per_merchant AS (
    SELECT merchant_id, merchant_name,
           coalesce(CAST(round(sum(net_revenue) FILTER (WHERE activity_date >= DATE '2026-06-16'), 0) AS DECIMAL(18,0)), 0) AS recent_revenue,
           coalesce(CAST(round(sum(net_revenue) FILTER (WHERE activity_date >= DATE '2026-06-02'
                                                       AND activity_date < DATE '2026-06-16'), 0) AS DECIMAL(18,0)), 0) AS prior_revenue
    FROM mart_merchant_daily GROUP BY ALL
)
SELECT * FROM per_merchant ORDER BY recent_revenue - prior_revenue, merchant_id LIMIT 5
