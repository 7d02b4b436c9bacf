SELECT feed, file_name, max(run_no) AS last_run, arg_max(content_hash, run_no) AS content_hash,
       CAST(count(*) AS INTEGER) AS times_written
FROM landing_files WHERE suffix(file_name, '.csv') GROUP BY feed, file_name
