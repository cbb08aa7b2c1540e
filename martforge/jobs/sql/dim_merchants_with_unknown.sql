SELECT * FROM dim_merchants
UNION ALL
SELECT '-1', 'UNK', 'unknown', 'unknown', 'unknown', 'unknown', CAST(0 AS DECIMAL(5,4)),
       DATE '1900-01-01', DATE '1900-01-01', DATE '9999-12-31', true
