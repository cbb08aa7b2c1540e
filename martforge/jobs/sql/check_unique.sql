-- standalone
SELECT 'payments.txn_id' AS target, CAST(txn_id AS VARCHAR) AS unique_field, count(*) AS n_records
FROM payments WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1
UNION ALL
SELECT 'payments.psp_ref', psp_ref, count(*) FROM payments WHERE psp_ref IS NOT NULL
GROUP BY psp_ref HAVING count(*) > 1
UNION ALL
SELECT 'users.email', email, count(*) FROM users WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
