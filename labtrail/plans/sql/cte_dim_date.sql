-- Every date seen in the result date or the UTC dates of the two times.
SELECT DISTINCT d AS date FROM (
  SELECT result_date AS d FROM silver
  UNION ALL SELECT CAST(collected_time AS DATE) FROM silver
  UNION ALL SELECT CAST(completed_time AS DATE) FROM silver
) WHERE d IS NOT NULL
