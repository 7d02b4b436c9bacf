SELECT 'lab_results' AS feed, source_file, count(*) AS lines,
       count(*) FILTER (WHERE lab_result_id IS NULL AND patient_id IS NULL AND admission_id IS NULL
                        AND test_type IS NULL AND result_value IS NULL AND unit IS NULL
                        AND collected_time IS NULL AND completed_time IS NULL AND remarks IS NULL) AS blank_lines,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM lab_result_rows GROUP BY source_file
UNION ALL
SELECT 'api', source_file, count(*),
       count(*) FILTER (WHERE drug_code IS NULL AND drug_name IS NULL AND ward IS NULL AND quantity IS NULL
                        AND unit IS NULL AND reorder_level IS NULL AND expiry_date IS NULL AND updated_at IS NULL),
       min(line_no), max(line_no)
FROM inventory_rows GROUP BY source_file
