-- standalone
SELECT target, null_rows, CASE WHEN null_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'users.user_id' AS target, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM users
    UNION ALL SELECT 'users.email', count(*) FILTER (WHERE email IS NULL) FROM users
    UNION ALL SELECT 'merchants.merchant_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM merchants
    UNION ALL SELECT 'products.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'products.merchant_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM products
    UNION ALL SELECT 'carts.cart_id', count(*) FILTER (WHERE cart_id IS NULL) FROM carts
    UNION ALL SELECT 'shop_orders.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'shop_orders.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'payments.txn_id', count(*) FILTER (WHERE txn_id IS NULL) FROM payments
    UNION ALL SELECT 'shop_orders.cart_id', count(*) FILTER (WHERE cart_id IS NULL) FROM shop_orders
)
