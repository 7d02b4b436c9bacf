SELECT lab_result_id, patient_id, admission_id, test_type, result_date, collected_time,
       completed_time, turnaround_minutes, turnaround_minutes / 60.0 AS turnaround_hours
FROM fact
