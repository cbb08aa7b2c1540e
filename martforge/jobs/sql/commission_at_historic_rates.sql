, feed_once AS (SELECT DISTINCT * FROM merchant_feed),
snap_s AS (
    SELECT *, row_number() OVER w AS rn,
           lag(merchant_name) OVER w AS p_name, lag(tier) OVER w AS p_tier,
           lag(commission_pct) OVER w AS p_pct
    FROM feed_once WINDOW w AS (PARTITION BY merchant_id ORDER BY feed_date)
),
snap_c AS (
    SELECT *, CASE WHEN rn = 1 OR p_name IS DISTINCT FROM merchant_name OR p_tier IS DISTINCT FROM tier
                        OR p_pct IS DISTINCT FROM commission_pct THEN 1 ELSE 0 END AS chg
    FROM snap_s
),
snap_g AS (SELECT *, sum(chg) OVER (PARTITION BY merchant_id ORDER BY feed_date) AS grp FROM snap_c),
snap_v AS (
    SELECT merchant_id, grp, min(feed_date) AS start_feed,
           arg_max_null(merchant_name, feed_date) AS merchant_name,
           arg_max_null(category, feed_date) AS merchant_category,
           arg_max_null(country, feed_date) AS merchant_country,
           arg_max_null(tier, feed_date) AS merchant_tier,
           arg_max_null(commission_pct, feed_date) AS commission_pct,
           arg_max_null(joined_date, feed_date) AS joined_on,
           arg_min_null(joined_date, feed_date) AS first_joined
    FROM snap_g GROUP BY merchant_id, grp
),
snap_w AS (
    SELECT *, CASE WHEN grp = 1 THEN first_joined ELSE start_feed END AS valid_from,
           lead(start_feed) OVER (PARTITION BY merchant_id ORDER BY grp) AS next_start
    FROM snap_v
),
merchant_versions AS (
    SELECT md5(merchant_id || '|' || CAST(valid_from AS VARCHAR)) AS merchant_version_sk, merchant_id,
       merchant_name, merchant_category, merchant_country, merchant_tier, commission_pct, joined_on,
       valid_from, coalesce(CAST(next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
       next_start IS NULL AS is_current
FROM snap_w
),
lines_then AS (
    SELECT e.order_id, e.line_no, e.merchant_id, CAST(e.ordered_at AS DATE) AS order_date, e.net_amount,
           v.merchant_tier AS merchant_tier_then, v.commission_pct AS commission_pct_then,
           CAST(round(e.net_amount * v.commission_pct, 2) AS DECIMAL(18,2)) AS commission_amount_then,
           e.commission_amount AS commission_amount_now, e.is_settled
    FROM order_lines_enriched e
    LEFT JOIN merchant_versions v ON v.merchant_id = e.merchant_id
         AND CAST(e.ordered_at AS DATE) BETWEEN v.valid_from AND v.valid_to
)
SELECT merchant_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(round(sum(net_amount), 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(coalesce(round(sum(commission_amount_then), 2), 0) AS DECIMAL(18,2)) AS commission_then,
       CAST(round(sum(commission_amount_now), 2) AS DECIMAL(18,2)) AS commission_now,
       count(*) FILTER (WHERE commission_amount_then IS NULL) AS lines_without_version,
       CAST(round(sum(commission_amount_now), 2) - coalesce(round(sum(commission_amount_then), 2), 0) AS DECIMAL(18,2)) AS difference
FROM lines_then WHERE is_settled
GROUP BY ALL
