SELECT result_date, test_type, count(*) AS tests, count(DISTINCT patient_id) AS patients,
       CAST(sum(epoch_us(completed_time) - epoch_us(collected_time)) AS DOUBLE) / count(epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS avg_minutes,
       min(turnaround_minutes) AS min_minutes, max(turnaround_minutes) AS max_minutes
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
