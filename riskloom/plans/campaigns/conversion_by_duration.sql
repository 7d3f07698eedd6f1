WITH cuts AS (
    SELECT
        quantile_cont(duration::DOUBLE, 0.25) AS q1,
        quantile_cont(duration::DOUBLE, 0.5) AS q2,
        quantile_cont(duration::DOUBLE, 0.75) AS q3
    FROM contacts
), banded AS (
    SELECT *, CASE WHEN duration < q1 THEN 1 WHEN duration < q2 THEN 2 WHEN duration < q3 THEN 3 ELSE 4 END AS band_no
    FROM contacts, cuts
    WHERE duration IS NOT NULL
), rates AS (
    SELECT
        band_no,
        min(duration) AS min_duration,
        max(duration) AS max_duration,
        count(duration) AS n,
        count(*) FILTER (deposit = 1) AS deposits,
        100 * avg(deposit) AS conversion_pct,
        deposits / nullif(n - deposits, 0) AS odds
    FROM unnest([1, 2, 3, 4]) bands (band_no)
    LEFT JOIN banded USING (band_no)
    GROUP BY band_no
)
SELECT * EXCLUDE odds, odds / nullif(lag(odds) OVER (ORDER BY band_no), 0) AS odds_ratio_to_shorter
FROM rates
