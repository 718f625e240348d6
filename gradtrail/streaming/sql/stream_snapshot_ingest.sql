WITH copies AS (
    SELECT folder, file_name, max(file_id) AS file_id, snapshot_date, count(*) AS deliveries
    FROM dated_detail_files
    GROUP BY ALL
)
SELECT c.*, coalesce(bool_or(r.header_ok), false) AS header_ok,
       count(*) FILTER (r.header_ok AND record_no > 0 AND len(fields) = 23) AS accepted,
       count(*) FILTER (r.header_ok AND record_no > 0 AND len(fields) <> 23) AS rejected
FROM copies c LEFT JOIN delivered_records r ON r.file_id = c.file_id
GROUP BY ALL
