SELECT test_type, raw_result_value AS raw_value, count(*) AS rows
FROM silver
WHERE result_value IS NULL AND raw_result_value IS NOT NULL AND raw_result_value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
GROUP BY 1, 2 ORDER BY 1, 2
