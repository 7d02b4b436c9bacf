SELECT patient_id, count(*) AS total_tests, min(result_date) AS first_test_date,
       max(result_date) AS last_test_date, avg(result_value) AS avg_result_value,
       CAST(sum(epoch_us(completed_time) - epoch_us(collected_time)) AS DOUBLE) / count(epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS avg_turnaround_minutes,
       count(DISTINCT test_type) AS distinct_test_types
FROM silver WHERE patient_id IS NOT NULL GROUP BY patient_id ORDER BY patient_id
