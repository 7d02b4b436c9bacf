SELECT t.source_file, count(*) AS lines,
       count(*) FILTER (WHERE s.arrival_seq = t.arrival_seq) AS silver_rows,
       count(*) FILTER (WHERE t.lab_result_id IS NULL AND t.patient_id IS NULL AND t.admission_id IS NULL
                        AND t.test_type IS NULL AND t.result_value IS NULL AND t.unit IS NULL
                        AND t.collected_time IS NULL AND t.completed_time IS NULL) AS blank,
       count(*) FILTER (WHERE (t.lab_result_id IS NULL OR t.patient_id IS NULL OR t.test_type IS NULL)
                        AND NOT (t.lab_result_id IS NULL AND t.patient_id IS NULL AND t.admission_id IS NULL
                                 AND t.test_type IS NULL AND t.result_value IS NULL AND t.unit IS NULL
                                 AND t.collected_time IS NULL AND t.completed_time IS NULL)) AS missing_key,
       count(*) FILTER (WHERE t.lab_result_id IS NOT NULL AND t.patient_id IS NOT NULL AND t.test_type IS NOT NULL
                        AND s.arrival_seq <> t.arrival_seq) AS duplicate
FROM typed t LEFT JOIN silver s ON s.lab_result_id = t.lab_result_id
GROUP BY t.source_file ORDER BY t.source_file
