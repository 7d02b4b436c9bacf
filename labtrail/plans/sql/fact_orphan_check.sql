SELECT dimension, fact_rows, orphans, orphans = 0 AS passed FROM (
SELECT 'patient' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM silver WHERE patient_id IS NOT NULL)) AS orphans
FROM fact
UNION ALL
SELECT 'test_type', count(*),
       count(*) FILTER (WHERE test_type NOT IN (SELECT test_type FROM silver WHERE test_type IS NOT NULL))
FROM fact
UNION ALL
SELECT 'date', count(*),
       count(*) FILTER (WHERE result_date IS NULL OR result_date NOT IN (SELECT date FROM dim_date))
FROM fact
)
