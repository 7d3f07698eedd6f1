WITH bands (band_no, band) AS (
    VALUES (1, 'low'), (2, 'mid_low'), (3, 'mid_high'), (4, 'high')
), cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3
    FROM contacts
), banded AS (
    SELECT *, CASE WHEN balance < q1 THEN 1 WHEN balance < q2 THEN 2 WHEN balance < q3 THEN 3 ELSE 4 END AS band_no
    FROM contacts, cuts
    WHERE balance IS NOT NULL
), rates AS (
    SELECT
        band_no, band,
        count(balance) AS n,
        count(*) FILTER (in_default = 1) AS defaults,
        100 * avg(in_default) AS default_pct,
        defaults / nullif(n - defaults, 0) AS odds
    FROM bands
    LEFT JOIN banded USING (band_no)
    GROUP BY band_no, band
)
SELECT
    *,
    odds / nullif(lead(odds) OVER (ORDER BY band_no), 0) AS odds_ratio_to_next,
    100 * (odds_ratio_to_next - 1) AS odds_excess_pct,
    if(band_no = 1, odds, odds - lag(odds) OVER (ORDER BY band_no)) AS odds_step
FROM rates
