, scoped AS (
    SELECT 'all' AS scope, hour_24, attempts FROM v_hour_of_day
    UNION ALL
    SELECT CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END, hour_24, attempts FROM v_hour_of_day
), per_hour AS (
    SELECT scope, hour_24, sum(attempts) AS attempts FROM scoped GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY attempts DESC, hour_24) AS rn FROM per_hour
)
SELECT s.scope, r.hour_24 AS peak_hour_24, CAST(coalesce(r.attempts, 0) AS BIGINT) AS attempts
FROM (VALUES ('all'), ('weekday'), ('weekend')) s(scope)
LEFT JOIN ranked r ON r.scope = s.scope AND r.rn = 1
