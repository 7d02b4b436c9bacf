-- Adds the result date (the date written at the start of the collection time).
SELECT *, CASE WHEN collected_time IS NOT NULL THEN CAST(substr(col_core, 1, 10) AS DATE) END AS result_date
FROM typed0
