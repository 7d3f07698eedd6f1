SELECT * FROM contacts ORDER BY id LIMIT 5
