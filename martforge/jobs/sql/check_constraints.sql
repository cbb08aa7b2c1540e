-- standalone
SELECT order_id, line_no, 'quantity_positive' AS rule_name FROM order_items WHERE NOT coalesce(quantity > 0, true)
UNION ALL SELECT order_id, line_no, 'unit_price_nonneg' FROM order_items WHERE NOT coalesce(unit_price >= 0, true)
UNION ALL SELECT order_id, line_no, 'discount_nonneg' FROM order_items WHERE NOT coalesce(discount_amt >= 0, true)
UNION ALL SELECT order_id, line_no, 'discount_within_gross' FROM order_items
WHERE NOT coalesce(discount_amt <= quantity * unit_price, true)
