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
), median_age AS (
    SELECT job, marital, floor(median(age::DOUBLE))::INT AS proposed FROM with_marital GROUP BY ALL
), with_age AS (
    SELECT c.* REPLACE (coalesce(c.age, f.proposed) AS age)
    FROM with_marital c
    LEFT JOIN median_age f ON f.job = c.job AND f.marital = c.marital
), education_mode_donors AS (
    SELECT job, marital, education AS proposed
    FROM with_age
    WHERE education IS NOT NULL
), education_mode AS (
    SELECT job, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM education_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_education AS (
    SELECT c.* REPLACE (coalesce(c.education, f.proposed) AS education)
    FROM with_age c
    LEFT JOIN education_mode f ON f.job = c.job AND f.marital = c.marital
)
SELECT * REPLACE (
    coalesce(lower(in_default) = 'yes', false)::TINYINT AS in_default,
    coalesce(lower(housing) = 'yes', false)::TINYINT AS housing,
    coalesce(lower(loan) = 'yes', false)::TINYINT AS loan,
    coalesce(lower(deposit) = 'yes', false)::TINYINT AS deposit
)
FROM with_education
