SELECT feed, header_line, normalized,
       CASE WHEN feed = 'lab_results' THEN
         list_filter(['lab_result_id', 'patient_id', 'admission_id', 'test_type', 'result_value', 'unit',
                      'collected_time', 'completed_time'], lambda c: NOT list_contains(normalized, c))
       ELSE CAST([] AS VARCHAR[]) END AS missing_required,
       len(list_distinct(normalized)) < len(normalized) AS collision
FROM (
  SELECT DISTINCT feed, header_line,
         list_transform(string_split(header_line, ','),
                        lambda x: replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), ' ', '_')) AS normalized
  FROM landing_files WHERE header_line IS NOT NULL
)
