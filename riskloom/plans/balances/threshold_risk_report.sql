WITH bins AS (
    SELECT 'to_500' AS grid, unnest(generate_series(-1600, 500, 100))::INT AS hi
    UNION ALL
    SELECT 'to_900', unnest(generate_series(-1500, 900, 100))::INT
), rates AS (
    SELECT grid, hi, count(balance) AS n, 100 * avg(in_default) AS default_pct
    FROM bins
    LEFT JOIN contacts ON balance > hi - 100 AND balance <= hi
    GROUP BY grid, hi
), carried AS (
    SELECT *, last_value(default_pct IGNORE NULLS) OVER (PARTITION BY grid ORDER BY hi DESC) AS rate
    FROM rates
), paired AS (
    SELECT *, lag(rate) OVER (PARTITION BY grid ORDER BY hi DESC) AS earlier
    FROM carried
)
SELECT
    grid, hi,
    '(' || (hi - 100) || ', ' || hi || ']' AS label,
    n, default_pct,
    CASE
        WHEN earlier IS NULL OR (earlier = 0 AND rate = 0) THEN 0
        ELSE 100 * (rate - earlier) / nullif(earlier, 0)
    END AS change_pct
FROM paired
