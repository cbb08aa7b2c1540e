, accounts AS (
    SELECT *, coalesce(lower(trim(email, ' ')), 'account ' || user_id) AS customer FROM stg_users
),
heads AS (
    SELECT customer, user_id AS customer_id, acquisition_channel FROM accounts
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY signed_up_at, user_id) = 1
),
money AS (SELECT DISTINCT txn_id, order_id, amount FROM stg_transactions WHERE is_approved = 1 OR is_refund = 1)
SELECT customer_id, h.acquisition_channel,
       (SELECT count(*) FROM accounts a WHERE a.customer = h.customer) AS accounts,
       (SELECT count(*) FROM accounts a JOIN stg_orders o USING (user_id) WHERE a.customer = h.customer AND o.is_settled) AS orders,
       (SELECT min(ordered_at) FROM accounts a JOIN stg_orders o USING (user_id) WHERE a.customer = h.customer AND o.is_settled) AS first_order_at,
       CAST(coalesce((SELECT sum(amount) FROM accounts a JOIN stg_orders o USING (user_id) JOIN money m USING (order_id)
                      WHERE a.customer = h.customer), 0) AS DECIMAL(18,2)) AS lifetime_value
FROM heads h
