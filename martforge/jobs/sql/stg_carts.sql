SELECT * FROM stg_carts
