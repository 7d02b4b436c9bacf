 SELECT 'drug_code' AS column_name, CASE WHEN count(drug_code) = 0 THEN 'string' WHEN bool_and(drug_code IS NULL OR (regexp_matches(drug_code, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(drug_code) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(drug_code IS NULL OR (CASE WHEN regexp_matches(drug_code, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(drug_code, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(drug_code) AS non_null, 1 AS column_position FROM inventory UNION ALL SELECT 'drug_name' AS column_name, CASE WHEN count(drug_name) = 0 THEN 'string' WHEN bool_and(drug_name IS NULL OR (regexp_matches(drug_name, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(drug_name) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(drug_name IS NULL OR (CASE WHEN regexp_matches(drug_name, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(drug_name, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(drug_name) AS non_null, 2 AS column_position FROM inventory UNION ALL SELECT 'ward' AS column_name, CASE WHEN count(ward) = 0 THEN 'string' WHEN bool_and(ward IS NULL OR (regexp_matches(ward, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(ward) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(ward IS NULL OR (CASE WHEN regexp_matches(ward, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(ward, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(ward) AS non_null, 3 AS column_position FROM inventory UNION ALL SELECT 'quantity' AS column_name, CASE WHEN count(quantity) = 0 THEN 'string' WHEN bool_and(quantity IS NULL OR (regexp_matches(quantity, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(quantity) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(quantity IS NULL OR (CASE WHEN regexp_matches(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(quantity) AS non_null, 4 AS column_position FROM inventory UNION ALL SELECT 'unit' AS column_name, CASE WHEN count(unit) = 0 THEN 'string' WHEN bool_and(unit IS NULL OR (regexp_matches(unit, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(unit) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(unit IS NULL OR (CASE WHEN regexp_matches(unit, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(unit, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(unit) AS non_null, 5 AS column_position FROM inventory UNION ALL SELECT 'reorder_level' AS column_name, CASE WHEN count(reorder_level) = 0 THEN 'string' WHEN bool_and(reorder_level IS NULL OR (regexp_matches(reorder_level, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(reorder_level) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(reorder_level IS NULL OR (CASE WHEN regexp_matches(reorder_level, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(reorder_level, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(reorder_level) AS non_null, 6 AS column_position FROM inventory UNION ALL SELECT 'expiry_date' AS column_name, CASE WHEN count(expiry_date) = 0 THEN 'string' WHEN bool_and(expiry_date IS NULL OR (regexp_matches(expiry_date, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(expiry_date) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(expiry_date IS NULL OR (CASE WHEN regexp_matches(expiry_date, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(expiry_date, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(expiry_date) AS non_null, 7 AS column_position FROM inventory UNION ALL SELECT 'updated_at' AS column_name, CASE WHEN count(updated_at) = 0 THEN 'string' WHEN bool_and(updated_at IS NULL OR (regexp_matches(updated_at, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(updated_at) AS BIGINT) IS NOT NULL)) THEN 'bigint' WHEN bool_and(updated_at IS NULL OR (CASE WHEN regexp_matches(updated_at, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(updated_at, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END) IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type, count(updated_at) AS non_null, 8 AS column_position FROM inventory
