SELECT cart_id, is_converted, order_id FROM fct_carts
WHERE (is_converted AND order_id IS NULL) OR (NOT is_converted AND order_id IS NOT NULL)
