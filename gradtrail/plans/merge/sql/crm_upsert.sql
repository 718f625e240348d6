SELECT enrollment_id, NULL::BIGINT AS session_id, * EXCLUDE (enrollment_id), 'kept' AS change_kind
FROM typed_enrollments ANTI JOIN enrollment_updates USING (enrollment_id)
UNION ALL BY NAME
SELECT u.* EXCLUDE (case_no), contact_id, account_id, 'updated' AS change_kind
FROM enrollment_updates u JOIN typed_enrollments USING (enrollment_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS change_kind FROM new_enrollments WHERE contact_id <> 'N/A' AND account_id <> 'N/A'
