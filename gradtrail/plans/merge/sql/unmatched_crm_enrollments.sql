SELECT enrollment_id, case_no, c.* EXCLUDE (enrollment_id)
FROM crm_merge JOIN typed_enrollments c USING (enrollment_id)
WHERE session_id IS NULL
