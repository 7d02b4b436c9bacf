WITH d AS (
  SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date AS full_date, year(date) AS year,
         month(date) AS month, day(date) AS day, isodow(date) AS day_of_week,
         strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_name
  FROM dim_date
), p AS (
  SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, patient_id
  FROM (SELECT DISTINCT patient_id FROM silver WHERE patient_id IS NOT NULL)
), t AS (
  SELECT row_number() OVER (ORDER BY test_type) AS test_type_key, test_type
  FROM (SELECT DISTINCT test_type FROM silver WHERE test_type IS NOT NULL)
), f AS (
  SELECT row_number() OVER () AS fact_key, * FROM fact
), checks AS (
  SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM d
  UNION ALL SELECT 'dim_date', 'full_date', 'not_null', count(*) FILTER (WHERE full_date IS NULL) FROM d
  UNION ALL SELECT 'dim_date', 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM d
  UNION ALL SELECT 'dim_date', 'month', 'not_null', count(*) FILTER (WHERE month IS NULL) FROM d
  UNION ALL SELECT 'dim_date', 'day', 'not_null', count(*) FILTER (WHERE day IS NULL) FROM d
  UNION ALL SELECT 'dim_date', 'day_of_week', 'not_null', count(*) FILTER (WHERE day_of_week IS NULL) FROM d
  UNION ALL SELECT 'dim_date', 'month_name', 'max_length', count(*) FILTER (WHERE strlen(month_name) > 12) FROM d
  UNION ALL SELECT 'dim_date', 'day_name', 'max_length', count(*) FILTER (WHERE strlen(day_name) > 12) FROM d
  UNION ALL SELECT 'dim_date', 'date_key', 'primary_key', count(*) FILTER (WHERE date_key IS NULL) + count(date_key) - count(DISTINCT date_key) FROM d
  UNION ALL SELECT 'dim_patient', 'patient_id', 'not_null', count(*) FILTER (WHERE patient_id IS NULL) FROM p
  UNION ALL SELECT 'dim_patient', 'patient_id', 'max_length', count(*) FILTER (WHERE strlen(patient_id) > 64) FROM p
  UNION ALL SELECT 'dim_patient', 'patient_key', 'primary_key', count(*) FILTER (WHERE patient_key IS NULL) + count(patient_key) - count(DISTINCT patient_key) FROM p
  UNION ALL SELECT 'dim_test_type', 'test_type', 'not_null', count(*) FILTER (WHERE test_type IS NULL) FROM t
  UNION ALL SELECT 'dim_test_type', 'test_type', 'max_length', count(*) FILTER (WHERE strlen(test_type) > 255) FROM t
  UNION ALL SELECT 'dim_test_type', 'test_type_key', 'primary_key', count(*) FILTER (WHERE test_type_key IS NULL) + count(test_type_key) - count(DISTINCT test_type_key) FROM t
  UNION ALL SELECT 'fact_lab_turnaround', 'lab_result_id', 'not_null', count(*) FILTER (WHERE lab_result_id IS NULL) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'patient_id', 'not_null', count(*) FILTER (WHERE patient_id IS NULL) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'test_type', 'not_null', count(*) FILTER (WHERE test_type IS NULL) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'lab_result_id', 'max_length', count(*) FILTER (WHERE strlen(lab_result_id) > 64) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'patient_id', 'max_length', count(*) FILTER (WHERE strlen(patient_id) > 64) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'admission_id', 'max_length', count(*) FILTER (WHERE strlen(admission_id) > 64) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'test_type', 'max_length', count(*) FILTER (WHERE strlen(test_type) > 255) FROM f
  UNION ALL SELECT 'fact_lab_turnaround', 'fact_key', 'primary_key', count(*) FILTER (WHERE fact_key IS NULL) + count(fact_key) - count(DISTINCT fact_key) FROM f
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
