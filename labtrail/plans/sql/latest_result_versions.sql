SELECT lab_result_id, patient_id, admission_id, test_type, result_date, collected_time,
       completed_time, turnaround_minutes, turnaround_minutes / 60.0 AS turnaround_hours, arrival_seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY lab_result_id
                               ORDER BY completed_time DESC, arrival_seq DESC) AS rn
  FROM (SELECT *, (epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS turnaround_minutes
        FROM typed
        WHERE lab_result_id IS NOT NULL AND patient_id IS NOT NULL AND test_type IS NOT NULL) m
  WHERE turnaround_minutes >= 0
) WHERE rn = 1
