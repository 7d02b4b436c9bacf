SELECT row_number() OVER (ORDER BY greatest(first_run, 6), patient_id) AS patient_key, patient_id, first_run
FROM (SELECT patient_id, CAST(min(landed_run) AS INTEGER) AS first_run FROM upsert
      WHERE patient_id IS NOT NULL GROUP BY patient_id)
