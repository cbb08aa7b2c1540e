-- standalone
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count,
       (SELECT count(*) - count(user_id) + count(*) - count(email) + count(*) - count(signup_ts) + count(*) - count(country) + count(*) - count(city) + count(*) - count(acquisition_channel) + count(*) - count(is_guest) FROM users) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows
UNION ALL
SELECT 'merchants' AS table_name, (SELECT count(*) FROM merchants) AS row_count,
       (SELECT count(*) - count(merchant_id) + count(*) - count(merchant_name) + count(*) - count(category) + count(*) - count(country) + count(*) - count(tier) + count(*) - count(commission_pct) + count(*) - count(joined_date) FROM merchants) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)) AS distinct_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) - count(product_id) + count(*) - count(merchant_id) + count(*) - count(sku) + count(*) - count(product_name) + count(*) - count(category) + count(*) - count(list_price) + count(*) - count(unit_cost) + count(*) - count(launched_date) + count(*) - count(status) FROM products) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows
UNION ALL
SELECT 'carts' AS table_name, (SELECT count(*) FROM carts) AS row_count,
       (SELECT count(*) - count(cart_id) + count(*) - count(user_id) + count(*) - count(created_ts) + count(*) - count(status) FROM carts) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM carts)) AS distinct_rows
UNION ALL
SELECT 'cart_items' AS table_name, (SELECT count(*) FROM cart_items) AS row_count,
       (SELECT count(*) - count(cart_id) + count(*) - count(product_id) + count(*) - count(quantity) + count(*) - count(added_ts) FROM cart_items) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cart_items)) AS distinct_rows
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count,
       (SELECT count(*) - count(order_id) + count(*) - count(user_id) + count(*) - count(cart_id) + count(*) - count(order_ts) + count(*) - count(status) + count(*) - count(ship_country) + count(*) - count(currency) FROM shop_orders) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count,
       (SELECT count(*) - count(order_id) + count(*) - count(line_no) + count(*) - count(product_id) + count(*) - count(merchant_id) + count(*) - count(quantity) + count(*) - count(unit_price) + count(*) - count(discount_amt) FROM order_items) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS row_count,
       (SELECT count(*) - count(txn_id) + count(*) - count(order_id) + count(*) - count(txn_ts) + count(*) - count(amount) + count(*) - count(currency) + count(*) - count(payment_method) + count(*) - count(status) + count(*) - count(decline_reason) + count(*) - count(psp_ref) FROM payments) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows
UNION ALL
SELECT 'merchant_feed' AS table_name, (SELECT count(*) FROM merchant_feed) AS row_count,
       (SELECT count(*) - count(merchant_id) + count(*) - count(feed_date) + count(*) - count(merchant_name) + count(*) - count(category) + count(*) - count(country) + count(*) - count(tier) + count(*) - count(commission_pct) + count(*) - count(joined_date) FROM merchant_feed) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM merchant_feed)) AS distinct_rows
UNION ALL
SELECT 'lineage_nodes' AS table_name, (SELECT count(*) FROM lineage_nodes) AS row_count,
       (SELECT count(*) - count(node_id) + count(*) - count(node_type) + count(*) - count(layer) + count(*) - count(materialized) + count(*) - count(tests) FROM lineage_nodes) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lineage_nodes)) AS distinct_rows
UNION ALL
SELECT 'lineage_edges' AS table_name, (SELECT count(*) FROM lineage_edges) AS row_count,
       (SELECT count(*) - count(from_node) + count(*) - count(to_node) FROM lineage_edges) AS null_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lineage_edges)) AS distinct_rows
