-- Silver inventory: missing tokens to NULL, blank lines dropped, then the first
-- arrival of each line, comparing wholly numeric columns by value.
SELECT arrival_seq, source_file, drug_code, drug_name, ward, quantity, unit, reorder_level,
       expiry_date, updated_at
FROM (
  SELECT n.*, row_number() OVER (PARTITION BY  CASE WHEN f_drug_code THEN CAST((CASE WHEN regexp_matches(drug_code, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(drug_code, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE drug_code END, CASE WHEN f_drug_name THEN CAST((CASE WHEN regexp_matches(drug_name, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(drug_name, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE drug_name END, CASE WHEN f_ward THEN CAST((CASE WHEN regexp_matches(ward, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(ward, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE ward END, CASE WHEN f_quantity THEN CAST((CASE WHEN regexp_matches(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE quantity END, CASE WHEN f_unit THEN CAST((CASE WHEN regexp_matches(unit, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(unit, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE unit END, CASE WHEN f_reorder_level THEN CAST((CASE WHEN regexp_matches(reorder_level, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(reorder_level, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE reorder_level END, CASE WHEN f_expiry_date THEN CAST((CASE WHEN regexp_matches(expiry_date, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(expiry_date, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE expiry_date END, CASE WHEN f_updated_at THEN CAST((CASE WHEN regexp_matches(updated_at, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(updated_at, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) AS VARCHAR) ELSE updated_at END ORDER BY arrival_seq) AS rn
  FROM (SELECT * FROM (SELECT arrival_seq, source_file, CASE WHEN drug_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_code END AS drug_code, CASE WHEN drug_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_name END AS drug_name, CASE WHEN ward IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ward END AS ward, CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity, CASE WHEN unit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit END AS unit, CASE WHEN reorder_level IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE reorder_level END AS reorder_level, CASE WHEN expiry_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE expiry_date END AS expiry_date, CASE WHEN updated_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE updated_at END AS updated_at FROM inventory_rows) c WHERE NOT ( drug_code IS NULL AND drug_name IS NULL AND ward IS NULL AND quantity IS NULL AND unit IS NULL AND reorder_level IS NULL AND expiry_date IS NULL AND updated_at IS NULL)) n,
       (SELECT  coalesce(bool_and(drug_code IS NULL OR (CASE WHEN regexp_matches(drug_code, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(drug_code, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_drug_code, coalesce(bool_and(drug_name IS NULL OR (CASE WHEN regexp_matches(drug_name, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(drug_name, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_drug_name, coalesce(bool_and(ward IS NULL OR (CASE WHEN regexp_matches(ward, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(ward, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_ward, coalesce(bool_and(quantity IS NULL OR (CASE WHEN regexp_matches(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_quantity, coalesce(bool_and(unit IS NULL OR (CASE WHEN regexp_matches(unit, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(unit, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_unit, coalesce(bool_and(reorder_level IS NULL OR (CASE WHEN regexp_matches(reorder_level, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(reorder_level, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_reorder_level, coalesce(bool_and(expiry_date IS NULL OR (CASE WHEN regexp_matches(expiry_date, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(expiry_date, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_expiry_date, coalesce(bool_and(updated_at IS NULL OR (CASE WHEN regexp_matches(updated_at, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(updated_at, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL), true) AS f_updated_at FROM (SELECT * FROM (SELECT CASE WHEN drug_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_code END AS drug_code, CASE WHEN drug_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_name END AS drug_name, CASE WHEN ward IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ward END AS ward, CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity, CASE WHEN unit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit END AS unit, CASE WHEN reorder_level IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE reorder_level END AS reorder_level, CASE WHEN expiry_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE expiry_date END AS expiry_date, CASE WHEN updated_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE updated_at END AS updated_at FROM inventory_rows) c WHERE NOT ( drug_code IS NULL AND drug_name IS NULL AND ward IS NULL AND quantity IS NULL AND unit IS NULL AND reorder_level IS NULL AND expiry_date IS NULL AND updated_at IS NULL))) f
) WHERE rn = 1
