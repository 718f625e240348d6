SELECT enrollment_id, contact_id, account_id, hs_class, e.* EXCLUDE (enrollment_id, contact_id, account_id)
FROM typed_enrollments e JOIN crm_contacts USING (contact_id)
WHERE hs_class IN (SELECT hs_class FROM import_sessions)
