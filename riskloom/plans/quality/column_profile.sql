WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT column_name, count(*) AS n_rows, count(value) AS n_filled, count(*) FILTER (value = '') AS n_blank
    FROM cells
    GROUP BY column_name
)
SELECT
    column_name,
    ordinal_position::INT AS column_no,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' END AS data_type,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_rows - n_filled, 0) AS n_null,
    coalesce(n_filled, 0) AS n_filled,
    coalesce(n_blank, 0) AS n_blank
FROM information_schema.columns
LEFT JOIN counted USING (column_name)
WHERE table_name = 'contacts_raw'
