-- Silver merged run by run: first arrival in (landed_run, arrival_seq) order.
SELECT * EXCLUDE (rn) FROM (
  SELECT t.*, l.landed_run,
         row_number() OVER (PARTITION BY t.lab_result_id ORDER BY l.landed_run, t.arrival_seq) AS rn
  FROM typed t JOIN landed l ON l.feed = 'lab_results' AND l.file_name = t.source_file
  WHERE t.lab_result_id IS NOT NULL AND t.patient_id IS NOT NULL AND t.test_type IS NOT NULL
) WHERE rn = 1
