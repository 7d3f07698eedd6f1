WITH logged AS (
    SELECT *, ln(balance + abs(min(balance::DOUBLE) OVER ()) + 1) AS balance_log
    FROM contacts
    WHERE balance IS NOT NULL
), log_cuts AS (
    SELECT
        quantile_cont(balance_log::DOUBLE, 0.25) AS q1,
        quantile_cont(balance_log::DOUBLE, 0.5) AS q2,
        quantile_cont(balance_log::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM logged
), log_banded AS (
    SELECT *, 1 + len([cut FOR cut IN [lower_fence, q1, q2, q3, upper_fence] IF cut <= balance_log]) AS band_no
    FROM logged, log_cuts
    WHERE balance_log IS NOT NULL
), cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3
    FROM logged
), limits AS (
    SELECT min(balance)::DOUBLE AS lowest, max(balance) - lowest AS span FROM logged
)
SELECT
    id, age, job, marital, education, in_default, balance, housing, loan, balance_log,
    CASE
        WHEN balance < cuts.q1 THEN 'low'
        WHEN balance < cuts.q2 THEN 'mid_low'
        WHEN balance < cuts.q3 THEN 'mid_high'
        ELSE 'high'
    END AS band,
    band_no::INT AS log_band_no,
    if(balance = lowest, 1, ceil((balance - lowest) * 15 / span))::INT AS bin_no
FROM log_banded, cuts, limits
