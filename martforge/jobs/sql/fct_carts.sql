SELECT * FROM fct_carts
