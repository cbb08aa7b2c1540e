SELECT target, violating_rows, CASE WHEN violating_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'stg_products.list_price' AS target, count(*) FILTER (WHERE coalesce(list_price <= 0, true)) AS violating_rows FROM stg_products
    UNION ALL SELECT 'stg_cart_items.quantity', count(*) FILTER (WHERE coalesce(quantity <= 0, true)) FROM stg_cart_items
    UNION ALL SELECT 'stg_order_items.quantity', count(*) FILTER (WHERE coalesce(quantity <= 0, true)) FROM stg_order_items
    UNION ALL SELECT 'fct_order_items.units', count(*) FILTER (WHERE coalesce(units <= 0, true)) FROM fct_order_items
)
