SELECT method_family, count(*) AS attempts,
       CAST(sum(is_declined) AS DOUBLE) / count(*) AS decline_rate,
       CAST(sum(is_approved) AS DOUBLE) / count(*) AS approval_rate,
       coalesce(CAST(sum(attempt_amount) FILTER (WHERE is_approved = 1 OR is_refund = 1) AS DECIMAL(18,2)), 0) AS settled_amount
FROM v_payment_attempt GROUP BY method_family
