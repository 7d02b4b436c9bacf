SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS patient_key
FROM (SELECT DISTINCT patient_id FROM silver WHERE patient_id IS NOT NULL)
