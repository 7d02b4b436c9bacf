SELECT CAST(l.landed_run AS INTEGER) AS run_no, t.result_date, count(*) AS rows,
       count(u.arrival_seq) AS silver_rows
FROM typed t
JOIN landed l ON l.feed = 'lab_results' AND l.file_name = t.source_file
LEFT JOIN upsert u ON u.arrival_seq = t.arrival_seq
WHERE t.result_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
