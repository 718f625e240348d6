-- The detail table after a refresh: delivered snapshots replace the direct ones of the same date.
WITH staying AS (
    SELECT * FROM registry_detail
    WHERE feed = 'legacy' OR snapshot_date NOT IN (SELECT snapshot_date FROM snapshot_ingest)
)
SELECT * FROM staying
UNION ALL BY NAME
SELECT (SELECT coalesce(max(row_id), 0) FROM staying) + row_number() OVER (ORDER BY file_id, record_no) AS row_id,
       'direct' AS feed, * EXCLUDE (file_id, record_no)
FROM snapshot_ingest
