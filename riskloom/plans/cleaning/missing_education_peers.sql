SELECT
    id, job, marital,
    (SELECT round(avg(age))::INT FROM contacts_raw WHERE job = c.job AND marital = c.marital) AS peer_age
FROM contacts_raw c
WHERE education IS NULL
