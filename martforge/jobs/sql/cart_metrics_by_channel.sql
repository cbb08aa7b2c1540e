SELECT acquisition_channel, count(*) AS carts,
       CAST(count(*) FILTER (WHERE is_converted) AS DOUBLE) / count(*) AS cart_conversion_rate,
       CAST(sum(abandoned_value) AS DECIMAL(18,2)) AS abandoned_value
FROM v_cart GROUP BY acquisition_channel
