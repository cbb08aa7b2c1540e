-- standalone
SELECT 'products.merchant_id' AS target, CAST(c.merchant_id AS VARCHAR) AS from_field FROM products c
WHERE c.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants p WHERE p.merchant_id = c.merchant_id)
UNION ALL SELECT 'shop_orders.user_id', CAST(c.user_id AS VARCHAR) FROM shop_orders c
WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
UNION ALL SELECT 'order_items.order_id', CAST(c.order_id AS VARCHAR) FROM order_items c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'carts.user_id', CAST(c.user_id AS VARCHAR) FROM carts c
WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
UNION ALL SELECT 'payments.order_id', CAST(c.order_id AS VARCHAR) FROM payments c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
