SELECT
    id, age,
    row_number() OVER (PARTITION BY job, marital ORDER BY age, id) AS age_rank,
    count(*) OVER (PARTITION BY job, marital) AS group_size,
    age_rank IN (floor((group_size + 1) / 2), ceil((group_size + 1) / 2)) AS is_middle
FROM contacts
WHERE age IS NOT NULL
