SELECT lab_result_id, patient_id, admission_id, test_type, collected_time,
       (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(collected_time)) / 60000000.0 AS pending_minutes
FROM silver
WHERE collected_time IS NOT NULL AND collected_time < TIMESTAMP '2025-01-01 00:00:00'
  AND completed_time IS NULL
ORDER BY lab_result_id
