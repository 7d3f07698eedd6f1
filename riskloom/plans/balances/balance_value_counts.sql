SELECT balance, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, balance) AS place
FROM contacts
WHERE balance IS NOT NULL
GROUP BY balance
