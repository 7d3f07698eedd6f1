WITH age_groups (age_group, age_from, age_to) AS (
    VALUES ('18-30', 18, 30), ('31-40', 30, 40), ('41-50', 40, 50), ('51-60', 50, 60), ('60+', 60, 100)
), profiles AS (
    SELECT age_group, education, job, count(*) AS n, count(*) FILTER (housing + loan + deposit >= 2) AS n_multi
    FROM contacts
    JOIN age_groups ON age > age_from AND age <= age_to
    WHERE education IS NOT NULL AND job IS NOT NULL
    GROUP BY age_group, education, job
)
SELECT *, 100 * n_multi / n AS multi_pct, rank() OVER (ORDER BY n_multi DESC) AS place
FROM profiles
WHERE n_multi > 0
