SELECT * FROM order_lines_enriched
