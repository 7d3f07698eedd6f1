WITH segments (segment_no, segment, housing, loan) AS (
    VALUES (1, 'neither', 0, 0), (2, 'loan_only', 0, 1), (3, 'mortgage_only', 1, 0), (4, 'both', 1, 1)
)
SELECT
    segment_no, segment,
    count(*) AS n,
    100 * count(*) / (SELECT count(*) FROM contacts) AS share_pct,
    count(balance) AS n_balance,
    avg(balance) AS mean_balance,
    median(balance::DOUBLE) AS median_balance,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    count(*) FILTER (in_default = 1) AS defaults,
    100 * avg(in_default) AS default_pct
FROM contacts
JOIN segments USING (housing, loan)
GROUP BY segment_no, segment
