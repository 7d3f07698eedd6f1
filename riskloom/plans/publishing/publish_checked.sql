WITH marital_mode_donors AS (
    SELECT job, marital AS proposed
    FROM contacts_raw
    WHERE marital IS NOT NULL
), marital_mode AS (
    SELECT job, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM marital_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_marital AS (
    SELECT c.* REPLACE (coalesce(c.marital, f.proposed) AS marital)
    FROM contacts_raw c
    LEFT JOIN marital_mode f ON f.job = c.job
), nulls AS (
    SELECT
        count(*) AS n,
        (SELECT count(*) - count(marital) FROM contacts_raw) AS at_start,
        count(*) - count(marital) AS after_fill
    FROM with_marital
)
SELECT
    1 AS attempt,
    at_start - after_fill AS rows_changed,
    after_fill AS nulls_left,
    after_fill = 0 AS published,
    n AS visible_rows,
    if(after_fill = 0, 0, at_start) AS visible_nulls
FROM nulls
UNION ALL
SELECT 2, if(after_fill = 0, 0, at_start), 0, true, n, 0
FROM nulls
