SELECT * FROM dim_merchants
