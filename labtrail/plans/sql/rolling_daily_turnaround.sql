SELECT test_type, result_date,
       sum(n) OVER w AS tests_7d,
       CAST(sum(micros) OVER w AS DOUBLE) / sum(n) OVER w / 60000000.0 AS avg_minutes_7d
FROM (
  SELECT test_type, result_date, count(*) AS n,
         sum(epoch_us(completed_time) - epoch_us(collected_time)) AS micros
  FROM fact GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY test_type ORDER BY result_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
ORDER BY 1, 2
