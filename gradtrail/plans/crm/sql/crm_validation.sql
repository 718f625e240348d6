SELECT enrollment_id, 'unknown contact' AS problem FROM typed_enrollments ANTI JOIN crm_contacts USING (contact_id)
UNION ALL
SELECT enrollment_id, 'unknown account' FROM typed_enrollments ANTI JOIN crm_accounts USING (account_id)
UNION ALL
SELECT enrollment_id, 'bad date'
FROM typed_enrollments t JOIN crm_enrollments e USING (enrollment_id)
WHERE (e.start_date <> '' AND t.start_date IS NULL) OR (e.end_date <> '' AND t.end_date IS NULL)
   OR (e.verified_date <> '' AND t.verified_date IS NULL)
UNION ALL
SELECT enrollment_id, 'ends before start' FROM typed_enrollments WHERE end_date < start_date
UNION ALL
SELECT enrollment_id, 'unknown status' FROM typed_enrollments
WHERE status NOT IN ('Attending', 'Graduated', 'Withdrew', 'Transferred out', 'Matriculating', 'Did not matriculate')
