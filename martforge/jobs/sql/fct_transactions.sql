SELECT * FROM fct_transactions
