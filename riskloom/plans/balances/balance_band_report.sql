WITH bands (band_no, band) AS (
    VALUES (1, 'very_low'), (2, 'low'), (3, 'mid_low'), (4, 'mid_high'), (5, 'high'), (6, 'very_high')
), cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM contacts
), banded AS (
    SELECT *, 1 + len([cut FOR cut IN [lower_fence, q1, q2, q3, upper_fence] IF cut <= balance]) AS band_no
    FROM contacts, cuts
    WHERE balance IS NOT NULL
), rates AS (
    SELECT
        band_no, band,
        count(balance) AS n,
        count(*) FILTER (in_default = 1) AS defaults,
        100 * avg(in_default) AS default_pct
    FROM bands
    LEFT JOIN banded USING (band_no)
    GROUP BY band_no, band
), merged AS (
    SELECT least(greatest(band_no, 2), 5) AS band_no, 100 * avg(in_default) AS merged_pct
    FROM banded
    GROUP BY 1
)
SELECT rates.*, merged_pct, merged_pct - default_pct AS gap
FROM rates
LEFT JOIN merged USING (band_no)
