SELECT row_number() OVER (ORDER BY greatest(first_run, 6), test_type) AS test_type_key, test_type, first_run
FROM (SELECT test_type, CAST(min(landed_run) AS INTEGER) AS first_run FROM upsert
      WHERE test_type IS NOT NULL GROUP BY test_type)
