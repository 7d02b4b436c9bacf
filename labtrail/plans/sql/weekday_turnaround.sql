SELECT day_of_week, day_name, test_type, tests, avg_minutes,
       tests / sum(tests) OVER (PARTITION BY test_type) AS share
FROM (
  SELECT CAST(isodow(d.date) AS INTEGER) AS day_of_week, strftime(d.date, '%A') AS day_name, f.test_type,
         count(*) AS tests,
         CAST(sum(epoch_us(f.completed_time) - epoch_us(f.collected_time)) AS DOUBLE) / count(*) / 60000000.0 AS avg_minutes
  FROM fact f JOIN dim_date d ON f.result_date = d.date
  GROUP BY 1, 2, 3
) ORDER BY 1, 3
