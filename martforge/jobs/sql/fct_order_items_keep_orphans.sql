, keep_lines AS (
    SELECT l.*, o.user_id, o.ordered_at, o.is_settled, p.unit_cost, m.commission_pct,
           p.product_id IS NOT NULL AS has_product, m.merchant_id IS NOT NULL AS has_merchant
    FROM stg_order_items l
    JOIN stg_orders o ON o.order_id = l.order_id
    LEFT JOIN stg_products p ON p.product_id = l.product_id
    LEFT JOIN stg_merchants m ON m.merchant_id = l.merchant_id
)
SELECT md5(CAST(k.order_id AS VARCHAR) || '|' || CAST(k.line_no AS VARCHAR)) AS order_item_sk,
       coalesce(dd.date_key, '-1') AS date_key, CAST(hour(k.ordered_at) AS INTEGER) AS time_key,
       coalesce(du.user_sk, '-1') AS user_sk,
       CASE WHEN k.has_merchant THEN md5(k.merchant_id) ELSE '-1' END AS merchant_sk,
       coalesce(dp.product_sk, '-1') AS product_sk,
       k.order_id, k.line_no, k.quantity AS units, k.net_amount,
       CAST(round(k.net_amount * coalesce(k.commission_pct, 0), 2) AS DECIMAL(18,2)) AS commission_amount,
       CAST(round(k.quantity * coalesce(k.unit_cost, 0), 2) AS DECIMAL(18,2)) AS cost_amount,
       CAST(round(k.net_amount - k.quantity * coalesce(k.unit_cost, 0), 2) AS DECIMAL(18,2)) AS margin_amount,
       k.is_settled
FROM keep_lines k
LEFT JOIN dim_dates dd ON dd.date_day = CAST(k.ordered_at AS DATE)
LEFT JOIN dim_users du ON du.user_id = k.user_id
LEFT JOIN dim_products dp ON dp.product_id = k.product_id
