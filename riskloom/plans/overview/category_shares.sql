SELECT column_name, level, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts)
UNPIVOT (level FOR column_name IN (in_default, housing, loan, deposit, job, marital, education))
GROUP BY column_name, level
