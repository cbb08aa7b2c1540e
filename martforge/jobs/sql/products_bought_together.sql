, basket AS (
    SELECT DISTINCT order_id, product_id FROM stg_order_items
    WHERE order_id IN (SELECT order_id FROM stg_orders WHERE is_settled) AND product_id IN (SELECT product_id FROM stg_products)
),
sizes AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_both
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
rated AS (
    SELECT p.*, CAST(orders_both AS DOUBLE) / (s.orders + c.orders - orders_both) AS similarity
    FROM pairs p JOIN sizes s USING (product_id) JOIN sizes c ON c.product_id = p.companion_id
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS companion_rank, companion_id, orders_both, similarity
FROM rated WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, companion_id) QUALIFY companion_rank <= 5
