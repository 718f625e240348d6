WITH pairs AS (
    SELECT *, case_no IN (7, 8, 9, 10, 12, 15) AS crm_first FROM crm_merge WHERE case_no <= 17 AND case_no <> 13
)
SELECT enrollment_id, session_id, case_no,
       CASE WHEN case_no >= 14 AND import_start - crm_start > 180 THEN crm_start ELSE import_start END AS start_date,
       CASE WHEN crm_first AND case_no <> 10 THEN crm_end ELSE import_end END AS end_date,
       CASE WHEN crm_first THEN c.verified_date ELSE i.verified_date END AS verified_date,
       CASE WHEN crm_first THEN crm_status ELSE import_status END AS status,
       d.degree_type,
       CASE WHEN NOT crm_first THEN i.data_source WHEN c.data_source = 'Transcript/Grade Report' THEN c.data_source
            ELSE 'Coordinator Verified' END AS data_source,
       coalesce(i.degree_text, c.degree_text) AS degree_text, coalesce(i.major_text, c.major_text) AS major_text
FROM pairs JOIN degree_reconciliation d USING (session_id, enrollment_id)
JOIN registry_import i USING (session_id) JOIN typed_enrollments c USING (enrollment_id)
UNION ALL
SELECT enrollment_id, NULL, case_no, start_date, end_date, verified_date, status, checked_type,
       data_source, degree_text, major_text
FROM crm_merge JOIN typed_enrollments c USING (enrollment_id) JOIN crm_corrections USING (enrollment_id)
WHERE case_no BETWEEN 25 AND 30 AND checked_type IS DISTINCT FROM c.degree_type
