-- The landing run of each listed CSV file: the first run listing its name.
SELECT feed, file_name, min(run_no) AS landed_run,
       arg_min(content_hash, run_no) AS landed_hash,
       count(*) - 1 AS later_runs
FROM landing_files
WHERE suffix(file_name, '.csv')
GROUP BY feed, file_name
