SELECT drug_code, ward, drug_name, quantity, updated_at, arrival_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY drug_code, ward
                               ORDER BY updated_at DESC NULLS LAST, arrival_seq DESC) AS rn
  FROM (
    SELECT arrival_seq, drug_code, ward, drug_name,
           CASE WHEN regexp_matches(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$') THEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))\s*$', 1) AS DOUBLE) END AS quantity,
           CASE WHEN core = '' THEN NULL
                WHEN regexp_matches(core, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN
                  TRY_CAST(regexp_replace(core, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
                  - CASE WHEN core LIKE '%Z' THEN INTERVAL 0 MINUTE
                         ELSE (CASE WHEN substr(core, -6, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(core, -5, 2) AS INTEGER) * 60 + CAST(substr(core, -2, 2) AS INTEGER))
                              * INTERVAL 1 MINUTE END
                ELSE TRY_CAST(core AS TIMESTAMP) END AS updated_at
    FROM (SELECT *, coalesce(regexp_extract(updated_at, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?)\s*$', 1), '') AS core FROM inventory) i
    WHERE drug_code IS NOT NULL AND ward IS NOT NULL
  )
) WHERE rn = 1
