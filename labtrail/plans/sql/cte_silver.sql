-- Rows with all three keys, first arrival per result id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY lab_result_id ORDER BY arrival_seq) AS rn
  FROM typed
  WHERE lab_result_id IS NOT NULL AND patient_id IS NOT NULL AND test_type IS NOT NULL
) WHERE rn = 1
