SELECT file_id, folder, file_name, coalesce(r.record_no, 0) AS record_no, snapshot_date,
       CASE WHEN record IS NULL THEN 'empty file' WHEN NOT header_ok THEN 'wrong header'
            WHEN len(fields) < 23 THEN 'too few fields' ELSE 'too many fields' END AS problem,
       record
FROM dated_detail_files LEFT JOIN delivered_records r USING (file_id)
WHERE file_id IN (SELECT max(file_id) FROM delivered_files GROUP BY folder, file_name)
  AND (record IS NULL OR CASE WHEN header_ok THEN len(fields) <> 23 ELSE r.record_no = 0 END)
