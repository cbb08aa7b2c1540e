-- standalone
SELECT 'users_is_guest_01' AS rule_name, 'users' AS table_name, count(*) FILTER (WHERE NOT coalesce(is_guest IN (0, 1), true)) AS violating_rows FROM users
UNION ALL SELECT 'merchants_tier_allowed', 'merchants', count(*) FILTER (WHERE NOT coalesce(tier IN ('bronze', 'silver', 'gold', 'platinum'), true)) FROM merchants
UNION ALL SELECT 'merchants_commission_0_1', 'merchants', count(*) FILTER (WHERE NOT coalesce(commission_pct BETWEEN 0 AND 1, true)) FROM merchants
UNION ALL SELECT 'products_list_price_positive', 'products', count(*) FILTER (WHERE NOT coalesce(list_price > 0, true)) FROM products
UNION ALL SELECT 'products_unit_cost_nonneg', 'products', count(*) FILTER (WHERE NOT coalesce(unit_cost >= 0, true)) FROM products
UNION ALL SELECT 'carts_status_allowed', 'carts', count(*) FILTER (WHERE NOT coalesce(status IN ('abandoned', 'converted', 'active'), true)) FROM carts
UNION ALL SELECT 'cart_items_quantity_positive', 'cart_items', count(*) FILTER (WHERE NOT coalesce(quantity > 0, true)) FROM cart_items
UNION ALL SELECT 'order_items_quantity_positive', 'order_items', count(*) FILTER (WHERE NOT coalesce(quantity > 0, true)) FROM order_items
UNION ALL SELECT 'order_items_unit_price_nonneg', 'order_items', count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, true)) FROM order_items
UNION ALL SELECT 'order_items_discount_nonneg', 'order_items', count(*) FILTER (WHERE NOT coalesce(discount_amt >= 0, true)) FROM order_items
UNION ALL SELECT 'payments_status_allowed', 'payments', count(*) FILTER (WHERE NOT coalesce(status IN ('approved', 'declined', 'refunded'), true)) FROM payments
