-- Non-negative turnarounds, latest completion per id, then the later arrival.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY lab_result_id
                               ORDER BY completed_time DESC, arrival_seq DESC) AS rn
  FROM (SELECT *, (epoch_us(completed_time) - epoch_us(collected_time)) / 60000000.0 AS turnaround_minutes
        FROM silver) m
  WHERE turnaround_minutes >= 0
) WHERE rn = 1
