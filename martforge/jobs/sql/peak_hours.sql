SELECT hour_label, daypart, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(sum(approvals) AS BIGINT) AS approvals
FROM mart_hourly_transactions GROUP BY ALL
ORDER BY attempts DESC, hour_label LIMIT 6
