SELECT result_date, count(*) AS total_tests, count(DISTINCT patient_id) AS unique_patients,
       avg(result_value) AS avg_result_value, min(result_value) AS min_result_value,
       max(result_value) AS max_result_value,
       CAST(sum(epoch_us(completed_time) - epoch_us(collected_time)) AS DOUBLE) / count(epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS avg_turnaround_minutes
FROM upsert WHERE result_date IS NOT NULL GROUP BY result_date ORDER BY result_date
