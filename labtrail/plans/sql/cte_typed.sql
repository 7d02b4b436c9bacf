-- Raw lab lines typed: missing tokens to NULL, lenient numbers and ISO times
-- (offsets converted to UTC, naive read as UTC), result date as written.
SELECT
  arrival_seq, source_file, line_no, raw_result_value, lab_result_id, patient_id,
  admission_id, test_type,
  CASE WHEN regexp_matches(result_value, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$')
       THEN TRY_CAST(regexp_extract(result_value, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END AS result_value,
  unit,
  CASE WHEN col_core = '' THEN NULL
       WHEN regexp_matches(col_core, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN
         TRY_CAST(regexp_replace(col_core, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         - CASE WHEN col_core LIKE '%Z' THEN INTERVAL 0 MINUTE
                ELSE (CASE WHEN substr(col_core, -6, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(col_core, -5, 2) AS INTEGER) * 60 + CAST(substr(col_core, -2, 2) AS INTEGER))
                     * INTERVAL 1 MINUTE END
       ELSE TRY_CAST(col_core AS TIMESTAMP) END AS collected_time,
  CASE WHEN cmp_core = '' THEN NULL
       WHEN regexp_matches(cmp_core, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN
         TRY_CAST(regexp_replace(cmp_core, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         - CASE WHEN cmp_core LIKE '%Z' THEN INTERVAL 0 MINUTE
                ELSE (CASE WHEN substr(cmp_core, -6, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(cmp_core, -5, 2) AS INTEGER) * 60 + CAST(substr(cmp_core, -2, 2) AS INTEGER))
                     * INTERVAL 1 MINUTE END
       ELSE TRY_CAST(cmp_core AS TIMESTAMP) END AS completed_time,
  col_core,
  remarks
FROM (
  SELECT arrival_seq, source_file, line_no, result_value AS raw_result_value,
    CASE WHEN lab_result_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE lab_result_id END AS lab_result_id,
    CASE WHEN patient_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN admission_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE admission_id END AS admission_id,
    CASE WHEN test_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE test_type END AS test_type,
    CASE WHEN result_value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE result_value END AS result_value,
    CASE WHEN unit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit END AS unit,
    CASE WHEN collected_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE coalesce(regexp_extract(collected_time, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?)\s*$', 1), '') END AS col_core,
    CASE WHEN completed_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE coalesce(regexp_extract(completed_time, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?)\s*$', 1), '') END AS cmp_core,
    CASE WHEN remarks IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE remarks END AS remarks
  FROM lab_result_rows
) cells
