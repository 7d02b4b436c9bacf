SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, patient_id
FROM (SELECT DISTINCT patient_id FROM silver WHERE patient_id IS NOT NULL)
