WITH marital_mode_donors AS (
    SELECT job, marital AS proposed
    FROM contacts_raw
    WHERE marital IS NOT NULL
), marital_mode AS (
    SELECT job, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM marital_mode_donors GROUP BY ALL)
    GROUP BY ALL
), median_age AS (
    SELECT job, marital, floor(median(age::DOUBLE))::INT AS proposed FROM contacts_raw GROUP BY ALL
), education_mode_donors AS (
    SELECT job, marital, education AS proposed
    FROM contacts_raw
    WHERE education IS NOT NULL
), education_mode AS (
    SELECT job, marital, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM education_mode_donors GROUP BY ALL)
    GROUP BY ALL
), in_default_mode_donors AS (
    SELECT
        lower(trim(job, ' ')) AS job,
        lower(trim(marital, ' ')) AS marital,
        lower(trim(housing, ' ')) AS housing,
        lower(trim(loan, ' ')) AS loan,
        in_default AS proposed
    FROM contacts_raw
    WHERE in_default IS NOT NULL
), in_default_mode AS (
    SELECT job, marital, housing, loan, first(proposed ORDER BY votes DESC, proposed) AS proposed
    FROM (SELECT *, count(*) AS votes FROM in_default_mode_donors GROUP BY ALL)
    GROUP BY ALL
)
SELECT c.id, c.job, c.marital, 'marital' AS column_name, f.proposed::VARCHAR AS proposed
FROM contacts_raw c
LEFT JOIN marital_mode f ON f.job = c.job
WHERE c.marital IS NULL
UNION ALL
SELECT c.id, c.job, c.marital, 'age' AS column_name, f.proposed::VARCHAR AS proposed
FROM contacts_raw c
LEFT JOIN median_age f ON f.job = c.job AND f.marital = c.marital
WHERE c.age IS NULL
UNION ALL
SELECT c.id, c.job, c.marital, 'education' AS column_name, f.proposed::VARCHAR AS proposed
FROM contacts_raw c
LEFT JOIN education_mode f ON f.job = c.job AND f.marital = c.marital
WHERE c.education IS NULL
UNION ALL
SELECT c.id, c.job, c.marital, 'in_default' AS column_name, f.proposed::VARCHAR AS proposed
FROM contacts_raw c
LEFT JOIN in_default_mode f
    ON f.job = lower(trim(c.job, ' '))
    AND f.marital = lower(trim(c.marital, ' '))
    AND f.housing = lower(trim(c.housing, ' '))
    AND f.loan = lower(trim(c.loan, ' '))
WHERE c.in_default IS NULL
