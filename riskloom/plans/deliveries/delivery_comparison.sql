WITH deliveries AS (
    SELECT
        delivered_on,
        count(*) AS n,
        count(*) FILTER (changed_at::DATE < delivered_on - 7) AS n_late,
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        100 * count(*) FILTER (lower(in_default) = 'yes') / count(*) AS default_pct
    FROM (SELECT DISTINCT * FROM contact_feed)
    GROUP BY delivered_on
)
SELECT
    *,
    100 * (default_pct - lag(default_pct) OVER days) / nullif(lag(default_pct) OVER days, 0) AS default_change_pct
FROM deliveries
WINDOW days AS (ORDER BY delivered_on)
