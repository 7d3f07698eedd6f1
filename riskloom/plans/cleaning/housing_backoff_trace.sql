WITH marked AS (
    SELECT *, housing IS NULL AS was_missing FROM contacts_raw
), housing_mode_donors AS (
    SELECT
        age,
        lower(trim(job, ' ')) AS job,
        lower(trim(education, ' ')) AS education,
        lower(trim(marital, ' ')) AS marital,
        housing AS proposed
    FROM marked
    WHERE housing IS NOT NULL
), housing_mode AS (
    SELECT age, job, education, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM housing_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_housing AS (
    SELECT c.* REPLACE (coalesce(c.housing, f.proposed) AS housing)
    FROM marked c
    LEFT JOIN housing_mode f
        ON f.age = c.age
        AND f.job = lower(trim(c.job, ' '))
        AND f.education = lower(trim(c.education, ' '))
        AND f.marital = lower(trim(c.marital, ' '))
), retry_mode_donors AS (
    SELECT
        age,
        lower(trim(job, ' ')) AS job,
        lower(trim(marital, ' ')) AS marital,
        housing AS proposed
    FROM with_housing
    WHERE housing IS NOT NULL
), retry_mode AS (
    SELECT age, job, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM retry_mode_donors GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    c.id,
    coalesce(c.housing, f.proposed) AS housing,
    CASE WHEN c.housing IS NOT NULL THEN 1 WHEN f.proposed IS NOT NULL THEN 2 END AS pass_no
FROM with_housing c
LEFT JOIN retry_mode f
    ON f.age = c.age
    AND f.job = lower(trim(c.job, ' '))
    AND f.marital = lower(trim(c.marital, ' '))
WHERE c.was_missing
