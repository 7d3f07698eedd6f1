WITH segments (segment_no, segment, housing, loan) AS (
    VALUES (1, 'neither', 0, 0), (2, 'loan_only', 0, 1), (3, 'mortgage_only', 1, 0), (4, 'both', 1, 1)
), figures AS (
    SELECT segment_no, segment, avg(balance) AS mean_balance, 100 * avg(in_default) AS default_pct
    FROM contacts
    JOIN segments USING (housing, loan)
    GROUP BY segment_no, segment
)
SELECT
    f.*,
    100 * (f.mean_balance - control.mean_balance) / nullif(control.mean_balance, 0) AS balance_change_pct,
    100 * (f.default_pct - control.default_pct) / nullif(control.default_pct, 0) AS default_change_pct
FROM figures f
LEFT JOIN figures control ON control.segment = 'neither'
