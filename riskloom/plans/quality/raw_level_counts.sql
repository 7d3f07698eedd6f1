SELECT column_name, level, count(*) AS n
FROM (SELECT * REPLACE (age::VARCHAR AS age) FROM contacts_raw)
UNPIVOT INCLUDE NULLS (
    level FOR column_name
    IN (age, job, marital, education, in_default, housing, loan, contact, contact_month, poutcome, deposit)
)
GROUP BY column_name, level
