SELECT lab_result_id, count(*) AS copies,
       count(DISTINCT (patient_id, admission_id, test_type, result_value, unit, collected_time, completed_time)) AS versions,
       min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
FROM (SELECT * REPLACE (CASE WHEN lab_result_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE lab_result_id END AS lab_result_id)
      FROM lab_result_rows)
WHERE lab_result_id IS NOT NULL
GROUP BY lab_result_id HAVING count(*) >= 2
