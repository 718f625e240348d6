SELECT file_id, record_no, snapshot_date, r.* EXCLUDE (file_id, record_no)
FROM accepted_records r JOIN dated_detail_files USING (file_id)
