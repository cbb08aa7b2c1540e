SELECT merchant_id, merchant_name, count(*) AS carts,
       count(*) FILTER (WHERE NOT is_converted) AS abandoned_carts,
       CAST(round(sum(abandoned_value), 2) AS DECIMAL(18,2)) AS abandoned_value,
       CAST(count(*) FILTER (WHERE NOT is_converted) AS DOUBLE) / count(*) AS abandonment_rate
FROM v_cart GROUP BY merchant_id, merchant_name
