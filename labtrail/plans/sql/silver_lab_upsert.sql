SELECT arrival_seq, lab_result_id, patient_id, admission_id, test_type, result_value, unit,
       collected_time, completed_time, result_date, remarks, CAST(landed_run AS INTEGER) AS landed_run
FROM upsert
