WITH cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM contacts
)
SELECT id, balance, balance < lower_fence OR balance > upper_fence AS is_outlier
FROM contacts, cuts
