SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month, count(*) AS fact_rows,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_amount
FROM order_lines_enriched GROUP BY 1
