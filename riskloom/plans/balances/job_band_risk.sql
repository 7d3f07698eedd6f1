WITH keyed AS (
    SELECT lower(trim(job, ' ')) AS job_key, balance, in_default
    FROM contacts
    WHERE job IS NOT NULL AND balance IS NOT NULL
), cuts AS (
    SELECT
        job_key,
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3
    FROM keyed
    GROUP BY job_key
)
SELECT
    job_key,
    CASE WHEN balance < q1 THEN 1 WHEN balance < q2 THEN 2 WHEN balance < q3 THEN 3 ELSE 4 END AS band_no,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    count(*) AS n,
    count(*) FILTER (in_default = 1) AS defaults,
    100 * avg(in_default) AS default_pct
FROM keyed
JOIN cuts USING (job_key)
GROUP BY ALL
