SELECT * FROM inventory ORDER BY arrival_seq LIMIT 5
