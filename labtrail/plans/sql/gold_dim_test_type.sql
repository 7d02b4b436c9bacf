SELECT test_type, row_number() OVER (ORDER BY test_type) AS test_type_key
FROM (SELECT DISTINCT test_type FROM silver WHERE test_type IS NOT NULL)
