WITH bands (band_no, band) AS (
    VALUES (1, 'very_low'), (2, 'low'), (3, 'mid_low'), (4, 'mid_high'), (5, 'high'), (6, 'very_high')
), logged AS (
    SELECT *, ln(balance + abs(min(balance::DOUBLE) OVER ()) + 1) AS balance_log
    FROM contacts
    WHERE balance IS NOT NULL
), cuts AS (
    SELECT
        quantile_cont(balance_log::DOUBLE, 0.25) AS q1,
        quantile_cont(balance_log::DOUBLE, 0.5) AS q2,
        quantile_cont(balance_log::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM logged
), banded AS (
    SELECT *, 1 + len([cut FOR cut IN [lower_fence, q1, q2, q3, upper_fence] IF cut <= balance_log]) AS band_no
    FROM logged, cuts
    WHERE balance_log IS NOT NULL
), rates AS (
    SELECT
        band_no, band,
        count(balance) AS n,
        count(*) FILTER (in_default = 1) AS defaults,
        100 * avg(in_default) AS default_pct
    FROM bands
    LEFT JOIN banded USING (band_no)
    GROUP BY band_no, band
)
SELECT band_no, band, [NULL, lower_fence, q1, q2, q3, upper_fence][band_no] AS log_from, n, defaults, default_pct
FROM rates, cuts
