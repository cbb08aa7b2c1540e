-- standalone
SELECT cart_id, product_id, count(*) AS n_records FROM cart_items
GROUP BY cart_id, product_id HAVING count(*) > 1
