WITH mean_age AS (
    SELECT job, marital, round(avg(age))::INT AS proposed FROM contacts_raw GROUP BY ALL
), with_age AS (
    SELECT c.* REPLACE (coalesce(c.age, f.proposed) AS age)
    FROM contacts_raw c
    LEFT JOIN mean_age f ON f.job = c.job AND f.marital = c.marital
), marital_mode_donors AS (
    SELECT job, marital AS proposed
    FROM with_age
    WHERE marital IS NOT NULL
), marital_mode AS (
    SELECT job, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM marital_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_marital AS (
    SELECT c.* REPLACE (coalesce(c.marital, f.proposed) AS marital)
    FROM with_age c
    LEFT JOIN marital_mode f ON f.job = c.job
), education_mode_donors AS (
    SELECT job, marital, education AS proposed
    FROM with_marital
    WHERE education IS NOT NULL
), education_mode AS (
    SELECT job, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM education_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_education AS (
    SELECT c.* REPLACE (coalesce(c.education, f.proposed) AS education)
    FROM with_marital c
    LEFT JOIN education_mode f ON f.job = c.job AND f.marital = c.marital
), housing_mode_donors AS (
    SELECT
        age,
        lower(trim(job, ' ')) AS job,
        lower(trim(education, ' ')) AS education,
        lower(trim(marital, ' ')) AS marital,
        housing AS proposed
    FROM with_education
    WHERE housing IS NOT NULL
), housing_mode AS (
    SELECT age, job, education, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM housing_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_housing AS (
    SELECT c.* REPLACE (coalesce(c.housing, f.proposed) AS housing)
    FROM with_education c
    LEFT JOIN housing_mode f
        ON f.age = c.age
        AND f.job = lower(trim(c.job, ' '))
        AND f.education = lower(trim(c.education, ' '))
        AND f.marital = lower(trim(c.marital, ' '))
), housing_retry_mode_donors AS (
    SELECT
        age,
        lower(trim(job, ' ')) AS job,
        lower(trim(marital, ' ')) AS marital,
        housing AS proposed
    FROM with_housing
    WHERE housing IS NOT NULL
), housing_retry_mode AS (
    SELECT age, job, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM housing_retry_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_housing_retry AS (
    SELECT c.* REPLACE (coalesce(c.housing, f.proposed) AS housing)
    FROM with_housing c
    LEFT JOIN housing_retry_mode f
        ON f.age = c.age
        AND f.job = lower(trim(c.job, ' '))
        AND f.marital = lower(trim(c.marital, ' '))
), in_default_mode_donors AS (
    SELECT
        lower(trim(job, ' ')) AS job,
        lower(trim(marital, ' ')) AS marital,
        lower(trim(housing, ' ')) AS housing,
        lower(trim(loan, ' ')) AS loan,
        in_default AS proposed
    FROM with_housing_retry
    WHERE in_default IS NOT NULL
), in_default_mode AS (
    SELECT job, marital, housing, loan, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM in_default_mode_donors GROUP BY ALL)
    GROUP BY ALL
), with_in_default AS (
    SELECT c.* REPLACE (coalesce(c.in_default, f.proposed) AS in_default)
    FROM with_housing_retry c
    LEFT JOIN in_default_mode f
        ON f.job = lower(trim(c.job, ' '))
        AND f.marital = lower(trim(c.marital, ' '))
        AND f.housing = lower(trim(c.housing, ' '))
        AND f.loan = lower(trim(c.loan, ' '))
)
SELECT * REPLACE (
    coalesce(lower(in_default) = 'yes', false)::TINYINT AS in_default,
    coalesce(lower(housing) = 'yes', false)::TINYINT AS housing,
    coalesce(lower(loan) = 'yes', false)::TINYINT AS loan,
    coalesce(lower(deposit) = 'yes', false)::TINYINT AS deposit
)
FROM with_in_default
