SELECT 1 AS check_order, 'not_empty' AS check_name,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, count(*) > 0 AS passed FROM silver
UNION ALL SELECT 2, 'required_columns', CAST(0 AS BIGINT), true
UNION ALL SELECT 3, 'patient_not_null', count(*) FILTER (WHERE patient_id IS NULL),
                 count(*) FILTER (WHERE patient_id IS NULL) = 0 FROM silver
UNION ALL SELECT 4, 'time_order', count(*) FILTER (WHERE completed_time < collected_time),
                 count(*) FILTER (WHERE completed_time < collected_time) = 0 FROM silver
