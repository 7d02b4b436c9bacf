SELECT arrival_seq, source_file, drug_code, drug_name, ward, quantity, unit, reorder_level,
       expiry_date, updated_at, CAST(landed_run AS INTEGER) AS landed_run
FROM (
  SELECT *, row_number() OVER (PARTITION BY drug_code, drug_name, ward, quantity, unit, reorder_level,
                                            expiry_date, updated_at
                               ORDER BY landed_run, arrival_seq) AS rn
  FROM (
    SELECT i.arrival_seq, i.source_file, CASE WHEN i.drug_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.drug_code END AS drug_code, CASE WHEN i.drug_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.drug_name END AS drug_name, CASE WHEN i.ward IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.ward END AS ward, CASE WHEN i.quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.quantity END AS quantity, CASE WHEN i.unit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.unit END AS unit, CASE WHEN i.reorder_level IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.reorder_level END AS reorder_level, CASE WHEN i.expiry_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.expiry_date END AS expiry_date, CASE WHEN i.updated_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE i.updated_at END AS updated_at, l.landed_run
    FROM inventory_rows i JOIN landed l ON l.feed = 'api' AND l.file_name = i.source_file
  ) c
  WHERE NOT (drug_code IS NULL AND drug_name IS NULL AND ward IS NULL AND quantity IS NULL AND unit IS NULL
             AND reorder_level IS NULL AND expiry_date IS NULL AND updated_at IS NULL)
) WHERE rn = 1
