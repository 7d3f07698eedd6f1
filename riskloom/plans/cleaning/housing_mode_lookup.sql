WITH counted AS (
    SELECT
        age,
        lower(trim(job, ' ')) AS job_key,
        lower(trim(education, ' ')) AS education_key,
        lower(trim(marital, ' ')) AS marital_key,
        housing AS housing_mode,
        count(*) AS votes
    FROM contacts_raw
    WHERE housing IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER peers)::BIGINT AS donors, votes = lead(votes, 1, 0) OVER ranking AS tied
FROM counted
WINDOW
    peers AS (PARTITION BY age, job_key, education_key, marital_key),
    ranking AS (PARTITION BY age, job_key, education_key, marital_key ORDER BY votes DESC, housing_mode)
QUALIFY row_number() OVER ranking = 1
