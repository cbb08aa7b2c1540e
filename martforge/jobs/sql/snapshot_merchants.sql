-- standalone
WITH f AS (SELECT DISTINCT * FROM merchant_feed),
s AS (
    SELECT *, row_number() OVER w AS rn,
           lag(merchant_name) OVER w AS p_name, lag(tier) OVER w AS p_tier,
           lag(commission_pct) OVER w AS p_pct
    FROM f WINDOW w AS (PARTITION BY merchant_id ORDER BY feed_date)
),
c AS (
    SELECT *, CASE WHEN rn = 1 OR p_name IS DISTINCT FROM merchant_name OR p_tier IS DISTINCT FROM tier
                        OR p_pct IS DISTINCT FROM commission_pct THEN 1 ELSE 0 END AS chg
    FROM s
),
g AS (SELECT *, sum(chg) OVER (PARTITION BY merchant_id ORDER BY feed_date) AS grp FROM c),
v AS (
    SELECT merchant_id, grp, min(feed_date) AS start_feed,
           arg_max_null(merchant_name, feed_date) AS merchant_name,
           arg_max_null(category, feed_date) AS merchant_category,
           arg_max_null(country, feed_date) AS merchant_country,
           arg_max_null(tier, feed_date) AS merchant_tier,
           arg_max_null(commission_pct, feed_date) AS commission_pct,
           arg_max_null(joined_date, feed_date) AS joined_on,
           arg_min_null(joined_date, feed_date) AS first_joined
    FROM g GROUP BY merchant_id, grp
),
w AS (
    SELECT *, CASE WHEN grp = 1 THEN first_joined ELSE start_feed END AS valid_from,
           lead(start_feed) OVER (PARTITION BY merchant_id ORDER BY grp) AS next_start
    FROM v
)
SELECT md5(merchant_id || '|' || CAST(valid_from AS VARCHAR)) AS merchant_version_sk, merchant_id,
       merchant_name, merchant_category, merchant_country, merchant_tier, commission_pct, joined_on,
       valid_from, coalesce(CAST(next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
       next_start IS NULL AS is_current
FROM w
