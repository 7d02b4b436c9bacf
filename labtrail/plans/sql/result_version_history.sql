WITH lines AS (
  SELECT t.*, l.landed_run,
         row(t.patient_id, t.admission_id, t.test_type, t.result_value, t.unit, t.collected_time, t.completed_time) AS compared
  FROM typed t JOIN landed l ON l.feed = 'lab_results' AND l.file_name = t.source_file
  WHERE t.lab_result_id IS NOT NULL AND t.patient_id IS NOT NULL AND t.test_type IS NOT NULL
), opening AS (
  SELECT * FROM (
    SELECT *, lag(compared) OVER w AS before, row_number() OVER w AS rn
    FROM lines WINDOW w AS (PARTITION BY lab_result_id ORDER BY landed_run, arrival_seq))
  WHERE rn = 1 OR compared IS DISTINCT FROM before
)
SELECT lab_result_id, CAST(row_number() OVER w AS INTEGER) AS version_no, arrival_seq, result_value, completed_time,
       CAST(landed_run AS INTEGER) AS valid_from_run, CAST(lead(landed_run) OVER w AS INTEGER) AS valid_to_run,
       lead(landed_run) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY lab_result_id ORDER BY landed_run, arrival_seq)
