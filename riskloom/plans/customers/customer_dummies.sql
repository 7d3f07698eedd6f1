WITH levels AS (
    SELECT 1 AS column_no, job AS level FROM contacts WHERE job <> 'admin.'
    UNION
    SELECT 2, marital FROM contacts WHERE marital <> 'divorced'
    UNION
    SELECT 3, education FROM contacts WHERE education <> 'primary'
), slots AS (
    SELECT *, (3 + row_number() OVER (ORDER BY column_no, level))::INT AS slot FROM levels
)
SELECT
    id,
    CASE WHEN age BETWEEN 30 AND 99 THEN least(age // 10 - 3, 3) END AS age_slot,
    j.slot AS job_slot,
    m.slot AS marital_slot,
    e.slot AS education_slot,
    (SELECT 4 + count(*) FROM slots)::INT AS n_slots
FROM contacts
LEFT JOIN slots j ON j.column_no = 1 AND j.level = job
LEFT JOIN slots m ON m.column_no = 2 AND m.level = marital
LEFT JOIN slots e ON e.column_no = 3 AND e.level = education
