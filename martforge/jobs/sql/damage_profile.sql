, tiers AS (
    SELECT DISTINCT price_tier FROM dim_products
), tier_rows AS (
    SELECT t.price_tier, count(f.product_sk) AS n FROM tiers t
    LEFT JOIN dim_products p ON p.price_tier = t.price_tier
    LEFT JOIN fct_order_items f ON f.product_sk = p.product_sk
    GROUP BY t.price_tier
)
SELECT 'total_revenue' AS diagnostic, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(net_amount) FROM fct_order_items WHERE is_settled), 0) AS DECIMAL(18,2)) AS value
UNION ALL SELECT 'null_net_amount', NULL, (SELECT count(*) FROM fct_order_items WHERE net_amount IS NULL)
UNION ALL SELECT 'orphan_merchant_rows', NULL, (SELECT count(*) FROM fct_order_items f
    WHERE NOT EXISTS (SELECT 1 FROM dim_merchants m WHERE m.merchant_sk = f.merchant_sk))
UNION ALL SELECT 'rows_per_price_tier', price_tier, n FROM tier_rows
UNION ALL SELECT 'mart_minus_fact', NULL,
    coalesce((SELECT sum(net_revenue) FROM mart_merchant_daily), 0)
    - coalesce((SELECT sum(net_amount) FROM fct_order_items WHERE is_settled), 0)
UNION ALL SELECT 'fact_minus_source', NULL,
    coalesce((SELECT sum(net_amount) FROM fct_order_items), 0)
    - coalesce((SELECT sum(quantity * unit_price - discount_amt) FROM order_items), 0)
