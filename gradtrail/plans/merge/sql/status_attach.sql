WITH changes AS (
    SELECT 'update' AS kind, * FROM enrollment_updates UNION ALL BY NAME SELECT 'new' AS kind, * FROM new_enrollments
)
SELECT kind, enrollment_id, session_id, contact_id, account_id, start_date, end_date, verified_date, status,
       degree_type, data_source, degree_text, major_text, enrollment_status
FROM changes LEFT JOIN (SELECT session_id, enrollment_status FROM registry_import) USING (session_id)
