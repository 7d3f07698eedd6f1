SELECT
    job, marital,
    count(age) AS n_known,
    count(*) - count(age) AS n_missing,
    avg(age) AS mean_age,
    round(avg(age))::INT AS mean_fill,
    floor(median(age::DOUBLE))::INT AS median_fill
FROM contacts_raw
WHERE job IS NOT NULL AND marital IS NOT NULL
GROUP BY job, marital
