SELECT * FROM detail_rows
WHERE feed <> 'legacy' AND snapshot_date = (SELECT max(snapshot_date) FROM registry_detail WHERE feed <> 'legacy')
