WITH cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM contacts
), counted AS (
    SELECT
        count(balance) AS n,
        count(*) FILTER (balance < lower_fence) AS n_below,
        count(*) FILTER (balance > upper_fence) AS n_above,
        100 * (n_below + n_above) / nullif(n, 0) AS outlier_pct,
        avg(balance) FILTER (balance NOT BETWEEN lower_fence AND upper_fence) AS outlier_mean,
        median(balance::DOUBLE) FILTER (balance NOT BETWEEN lower_fence AND upper_fence) AS outlier_median
    FROM contacts, cuts
)
SELECT n, cuts.*, counted.* EXCLUDE n
FROM counted, cuts
