WITH age_groups (age_group, age_from, age_to) AS (
    VALUES ('18-30', 18, 30), ('31-40', 30, 40), ('41-50', 40, 50), ('51-60', 50, 60), ('60+', 60, 100)
), members AS (
    SELECT 'age_group' AS dimension, age_group AS level, deposit, housing, loan
    FROM age_groups
    LEFT JOIN contacts ON age > age_from AND age <= age_to
    UNION ALL
    SELECT dimension, level, deposit, housing, loan
    FROM contacts
    UNPIVOT (level FOR dimension IN (job, marital, education))
)
SELECT
    dimension, level,
    count(deposit) AS n,
    100 * avg(deposit) AS deposit_pct,
    100 * avg(housing) AS housing_pct,
    100 * avg(loan) AS loan_pct
FROM members
GROUP BY dimension, level
