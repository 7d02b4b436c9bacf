SELECT test_type, CAST(rank AS INTEGER) AS rank, lab_result_id, patient_id, result_date, turnaround_minutes
FROM (
  SELECT *, row_number() OVER (PARTITION BY test_type ORDER BY turnaround_minutes DESC, lab_result_id) AS rank
  FROM fact
) WHERE rank <= 10 ORDER BY test_type, rank
