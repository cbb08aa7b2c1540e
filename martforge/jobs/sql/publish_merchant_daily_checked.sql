, c AS (
    SELECT 'mart_key_unique' AS check_name,
           (SELECT count(*) FROM (SELECT activity_date, merchant_id FROM mart_merchant_daily
                                  GROUP BY ALL HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'net_revenue_not_null',
           (SELECT count(*) FROM mart_merchant_daily WHERE net_revenue IS NULL)
    UNION ALL SELECT 'mart_agrees_with_fact',
           (SELECT count(*) FROM (
               SELECT 1 WHERE abs(coalesce((SELECT sum(net_revenue) FROM mart_merchant_daily), 0)
                                - coalesce((SELECT sum(net_amount) FROM fct_order_items WHERE is_settled), 0)) > 0.01))
)
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
UNION ALL
SELECT 'published', 0, CASE WHEN (SELECT max(violations) FROM c) = 0 THEN 'pass' ELSE 'fail' END
