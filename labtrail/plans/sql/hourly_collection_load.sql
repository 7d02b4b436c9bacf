SELECT hour, test_type, tests, avg_minutes, max_minutes,
       tests / sum(tests) OVER (PARTITION BY test_type) AS share_of_type
FROM (
  SELECT CAST(hour(collected_time) AS INTEGER) AS hour, test_type, count(*) AS tests,
         CAST(sum(epoch_us(completed_time) - epoch_us(collected_time)) AS DOUBLE) / count(epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS avg_minutes, max(turnaround_minutes) AS max_minutes
  FROM fact GROUP BY 1, 2
) ORDER BY 1, 2
