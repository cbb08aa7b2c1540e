SELECT merchant_id, merchant_name,
       CAST(round(sum(net_revenue), 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(round(sum(gross_revenue), 2) AS DECIMAL(18,2)) AS gross_revenue,
       count(DISTINCT order_id) AS orders,
       CAST(sum(net_revenue) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS aov,
       CAST(sum(units) AS BIGINT) AS units,
       CAST(round(sum(margin), 2) AS DECIMAL(18,2)) AS margin,
       CAST(round(sum(commission), 2) AS DECIMAL(18,2)) AS commission
FROM v_sales_line WHERE is_paid GROUP BY merchant_id, merchant_name
