SELECT t.arrival_seq, t.source_file, t.line_no, r.lab_result_id, r.patient_id, r.test_type,
       CASE WHEN t.lab_result_id IS NULL AND t.patient_id IS NULL AND t.admission_id IS NULL
                 AND t.test_type IS NULL AND t.result_value IS NULL AND t.unit IS NULL
                 AND t.collected_time IS NULL AND t.completed_time IS NULL THEN 'blank'
            WHEN t.lab_result_id IS NULL OR t.patient_id IS NULL OR t.test_type IS NULL THEN 'missing_key'
            ELSE 'duplicate' END AS reason,
       CASE WHEN t.lab_result_id IS NOT NULL AND t.patient_id IS NOT NULL AND t.test_type IS NOT NULL
            THEN s.arrival_seq END AS kept_arrival_seq
FROM typed t
JOIN lab_result_rows r ON r.arrival_seq = t.arrival_seq
LEFT JOIN silver s ON s.lab_result_id = t.lab_result_id
WHERE s.arrival_seq IS NULL OR s.arrival_seq <> t.arrival_seq
