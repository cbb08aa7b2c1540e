SELECT method_label,
       CAST(coalesce(sum(attempts) FILTER (WHERE activity_date = DATE '2026-06-10'), 0) AS BIGINT) AS incident_attempts,
       CAST(coalesce(sum(declines) FILTER (WHERE activity_date = DATE '2026-06-10'), 0) AS BIGINT) AS incident_declines,
       CAST(sum(declines) FILTER (WHERE activity_date = DATE '2026-06-10') AS DOUBLE)
         / nullif(sum(attempts) FILTER (WHERE activity_date = DATE '2026-06-10'), 0) AS incident_decline_rate,
       CAST(coalesce(sum(attempts) FILTER (WHERE activity_date <> DATE '2026-06-10'), 0) AS BIGINT) AS other_attempts,
       CAST(coalesce(sum(declines) FILTER (WHERE activity_date <> DATE '2026-06-10'), 0) AS BIGINT) AS other_declines,
       CAST(sum(declines) FILTER (WHERE activity_date <> DATE '2026-06-10') AS DOUBLE)
         / nullif(sum(attempts) FILTER (WHERE activity_date <> DATE '2026-06-10'), 0) AS other_decline_rate,
       coalesce(sum(attempts) FILTER (WHERE activity_date = DATE '2026-06-10'), 0) < 30 AS small_sample
FROM mart_payment_health_daily GROUP BY method_label
