WITH measured AS (
    SELECT 'balance' AS measure, 'in_default' AS split_by, in_default AS flag, balance AS value FROM contacts
    UNION ALL
    SELECT 'age', split_by, flag, age FROM contacts UNPIVOT (flag FOR split_by IN (deposit, housing, loan))
), cuts AS (
    SELECT
        measure, split_by, flag,
        count(*) AS n,
        quantile_cont(value::DOUBLE, 0.25) AS q1,
        quantile_cont(value::DOUBLE, 0.5) AS q2,
        quantile_cont(value::DOUBLE, 0.75) AS q3
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY measure, split_by, flag
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cuts
    JOIN measured USING (measure, split_by, flag)
)
SELECT
    measure, split_by, flag, n, q1, q2, q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
