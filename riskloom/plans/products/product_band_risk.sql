WITH segments (segment_no, segment, housing, loan) AS (
    VALUES (1, 'neither', 0, 0), (2, 'loan_only', 0, 1), (3, 'mortgage_only', 1, 0), (4, 'both', 1, 1)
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
        band_no, segment_no,
        count(balance) AS n,
        count(*) FILTER (in_default = 1) AS defaults,
        100 * avg(in_default) AS default_pct
    FROM (FROM segments, unnest([1, 2, 3, 4]) bands (band_no))
    LEFT JOIN banded USING (band_no, housing, loan)
    GROUP BY band_no, segment_no
)
SELECT r.*, 100 * (r.default_pct - control.default_pct) / nullif(control.default_pct, 0) AS change_pct
FROM rates r
JOIN rates control ON control.band_no = r.band_no AND control.segment_no = 1
