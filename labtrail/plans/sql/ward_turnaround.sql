SELECT a.ward, f.test_type, count(*) AS tests, count(DISTINCT f.admission_id) AS admissions,
       CAST(sum(epoch_us(f.completed_time) - epoch_us(f.collected_time)) AS DOUBLE) / count(*) / 60000000.0 AS avg_minutes,
       max(f.turnaround_minutes) AS max_minutes
FROM fact f JOIN admissions a ON f.admission_id = a.admission_id
GROUP BY 1, 2 ORDER BY 1, 2
