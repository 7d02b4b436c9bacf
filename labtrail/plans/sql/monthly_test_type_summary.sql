SELECT CAST(year(result_date) AS INTEGER) AS year, CAST(month(result_date) AS INTEGER) AS month,
       test_type, count(*) AS total_tests, count(DISTINCT patient_id) AS unique_patients,
       avg(result_value) AS avg_result_value, min(result_value) AS min_result_value,
       max(result_value) AS max_result_value,
       CAST(sum(epoch_us(completed_time) - epoch_us(collected_time)) AS DOUBLE) / count(epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS avg_turnaround_minutes
FROM silver WHERE result_date IS NOT NULL AND test_type IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
