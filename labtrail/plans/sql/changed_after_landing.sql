SELECT * FROM (
  SELECT l.feed, l.file_name, CAST(l.landed_run AS INTEGER) AS landed_run, l.landed_hash,
         min(f.run_no) FILTER (WHERE f.run_no > l.landed_run AND f.content_hash <> l.landed_hash) AS changed_run,
         max(f.run_no) AS latest_run, arg_max(f.content_hash, f.run_no) AS latest_hash
  FROM landed l JOIN landing_files f ON f.feed = l.feed AND f.file_name = l.file_name
  GROUP BY ALL
) WHERE changed_run IS NOT NULL
