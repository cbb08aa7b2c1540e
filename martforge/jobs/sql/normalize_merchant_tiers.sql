-- standalone
SELECT merchant_id, merchant_name, category, country,
       CASE WHEN tier <> lower(trim(tier)) AND lower(trim(tier)) IN ('bronze', 'silver', 'gold', 'platinum')
            THEN lower(trim(tier)) ELSE tier END AS tier,
       commission_pct, joined_date
FROM merchants
