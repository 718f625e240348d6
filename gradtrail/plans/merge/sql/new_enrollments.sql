SELECT session_id, contact_id, account_id, start_date, end_date, verified_date, status, degree_type,
       data_source, degree_text, major_text
FROM registry_import ANTI JOIN match_assignment USING (session_id)
