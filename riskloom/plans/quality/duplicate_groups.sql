SELECT * EXCLUDE (id, age), count(*) AS n, count(DISTINCT age) AS n_ages
FROM contacts_raw
GROUP BY ALL
HAVING count(*) > 1
