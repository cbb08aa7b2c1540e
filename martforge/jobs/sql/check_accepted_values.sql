SELECT 'stg_merchants.merchant_tier' AS target, merchant_tier AS value_field, count(*) AS n_records
FROM stg_merchants WHERE merchant_tier NOT IN ('bronze', 'silver', 'gold', 'platinum') GROUP BY 2
UNION ALL SELECT 'stg_carts.cart_status', cart_status, count(*) FROM stg_carts
WHERE cart_status NOT IN ('abandoned', 'converted', 'active') GROUP BY 2
UNION ALL SELECT 'stg_transactions.txn_status', txn_status, count(*) FROM stg_transactions
WHERE txn_status NOT IN ('approved', 'declined', 'refunded') GROUP BY 2
UNION ALL SELECT 'stg_products.price_tier', price_tier, count(*) FROM stg_products
WHERE price_tier NOT IN ('budget', 'mid', 'premium') GROUP BY 2
UNION ALL SELECT 'dim_payment_methods.method_family', method_family, count(*) FROM dim_payment_methods
WHERE method_family NOT IN ('card', 'bank', 'wallet', 'unknown') GROUP BY 2
