SELECT
    changed_at::DATE AS change_date,
    count(*) AS n,
    count(*) - count(id) AS null_id,
    count(*) - count(age) AS null_age,
    count(*) - count(marital) AS null_marital,
    count(*) - count(education) AS null_education,
    count(*) - count(housing) AS null_housing,
    count(*) - count(in_default) AS null_in_default,
    count(*) FILTER (list_bool_or([
        cell <> trim(cell, ' ')
        FOR cell IN [job, marital, education, in_default, housing, loan, contact, contact_month, poutcome, deposit]
    ])) AS n_padded
FROM (SELECT DISTINCT * FROM contact_feed)
WHERE changed_at IS NOT NULL
GROUP BY change_date
