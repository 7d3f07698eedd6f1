WITH bands (band_no, band) AS (
    VALUES (1, 'very_low'), (2, 'low'), (3, 'mid_low'), (4, 'mid_high'), (5, 'high'), (6, 'very_high')
), logged AS (
    SELECT *, ln(balance + abs(min(balance::DOUBLE) OVER ()) + 1) AS balance_log
    FROM contacts
    WHERE balance IS NOT NULL
), raw_cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM logged
), raw_banded AS (
    SELECT *, 1 + len([cut FOR cut IN [lower_fence, q1, q2, q3, upper_fence] IF cut <= balance]) AS band_no
    FROM logged, raw_cuts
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
)
SELECT
    *,
    (SELECT count(*) FROM raw_banded WHERE band_no = bands.band_no) AS n_raw,
    (SELECT 100 * avg(in_default) FROM raw_banded WHERE band_no = bands.band_no) AS default_pct_raw,
    (SELECT count(*) FROM log_banded WHERE band_no = bands.band_no) AS n_log,
    (SELECT 100 * avg(in_default) FROM log_banded WHERE band_no = bands.band_no) AS default_pct_log,
    (SELECT 100 * avg(in_default) FROM log_banded WHERE band_no = bands.band_no)
        - (SELECT 100 * avg(in_default) FROM raw_banded WHERE band_no = bands.band_no) AS gap
FROM bands
