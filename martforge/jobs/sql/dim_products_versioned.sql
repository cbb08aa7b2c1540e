SELECT product_sk, product_id, merchant_id, merchant_name, list_price, price_tier,
       product_status, launched_on AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM dim_products
