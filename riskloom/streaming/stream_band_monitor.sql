WITH cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3
    FROM contacts
), both_tables AS (
    SELECT NULL AS message_id, NULL AS delivered_on, balance, in_default FROM contacts
    UNION ALL
    SELECT DISTINCT message_id, delivered_on, balance, coalesce(lower(in_default) = 'yes', false)::INT FROM contact_feed
), banded AS (
    SELECT *, CASE WHEN balance < q1 THEN 1 WHEN balance < q2 THEN 2 WHEN balance < q3 THEN 3 ELSE 4 END AS band_no
    FROM both_tables, cuts
    WHERE balance IS NOT NULL AND q1 IS NOT NULL
)
SELECT
    delivered_on, band_no,
    count(*) AS n,
    count(*) FILTER (in_default = 1) AS defaults,
    100 * avg(in_default) AS default_pct,
    (SELECT 100 * avg(in_default) FROM banded WHERE message_id IS NULL AND band_no = m.band_no) AS baseline_pct
FROM banded m
WHERE message_id IS NOT NULL
GROUP BY delivered_on, band_no
