SELECT row_id AS id, column_name, if(value IS NULL, 'absent', 'blank') AS problem
FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM contacts_raw)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
WHERE value IS NULL OR value = ''
