SELECT 'stg_users' AS model_name, count(*) AS row_count FROM stg_users
UNION ALL SELECT 'stg_merchants' AS model_name, count(*) AS row_count FROM stg_merchants
UNION ALL SELECT 'stg_products' AS model_name, count(*) AS row_count FROM stg_products
UNION ALL SELECT 'stg_carts' AS model_name, count(*) AS row_count FROM stg_carts
UNION ALL SELECT 'stg_cart_items' AS model_name, count(*) AS row_count FROM stg_cart_items
UNION ALL SELECT 'stg_orders' AS model_name, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_order_items' AS model_name, count(*) AS row_count FROM stg_order_items
UNION ALL SELECT 'stg_transactions' AS model_name, count(*) AS row_count FROM stg_transactions
UNION ALL SELECT 'dim_dates' AS model_name, count(*) AS row_count FROM dim_dates
UNION ALL SELECT 'dim_time_of_day' AS model_name, count(*) AS row_count FROM dim_time_of_day
UNION ALL SELECT 'dim_users' AS model_name, count(*) AS row_count FROM dim_users
UNION ALL SELECT 'dim_merchants' AS model_name, count(*) AS row_count FROM dim_merchants
UNION ALL SELECT 'dim_products' AS model_name, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'dim_payment_methods' AS model_name, count(*) AS row_count FROM dim_payment_methods
UNION ALL SELECT 'fct_order_items' AS model_name, count(*) AS row_count FROM fct_order_items
UNION ALL SELECT 'fct_transactions' AS model_name, count(*) AS row_count FROM fct_transactions
UNION ALL SELECT 'fct_carts' AS model_name, count(*) AS row_count FROM fct_carts
UNION ALL SELECT 'mart_merchant_daily' AS model_name, count(*) AS row_count FROM mart_merchant_daily
UNION ALL SELECT 'mart_hourly_transactions' AS model_name, count(*) AS row_count FROM mart_hourly_transactions
UNION ALL SELECT 'mart_funnel_daily' AS model_name, count(*) AS row_count FROM mart_funnel_daily
UNION ALL SELECT 'mart_payment_health_daily' AS model_name, count(*) AS row_count FROM mart_payment_health_daily
