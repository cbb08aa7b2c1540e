SELECT row_number() OVER (ORDER BY user_id) AS user_key, user_id,
       CAST(year(signed_up_on) * 10000 + month(signed_up_on) * 100 + day(signed_up_on) AS INTEGER) AS signup_date_key,
       user_country, tenure_bucket
FROM dim_users
