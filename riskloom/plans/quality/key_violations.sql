SELECT id, if(id IS NULL, 'absent', 'repeated') AS problem, count(*) AS n, count(DISTINCT whole_row) AS n_versions
FROM contacts_raw whole_row
GROUP BY id
HAVING count(*) > 1 OR id IS NULL
