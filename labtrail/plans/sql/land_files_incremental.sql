SELECT l.feed, l.file_name, CAST(l.landed_run AS INTEGER) AS landed_run, l.landed_hash,
       CAST(l.later_runs AS INTEGER) AS skipped_runs,
       CAST(count(*) FILTER (WHERE f.run_no > l.landed_run AND f.content_hash <> l.landed_hash) AS INTEGER) AS changed_skipped
FROM landed l JOIN landing_files f ON f.feed = l.feed AND f.file_name = l.file_name
GROUP BY ALL
