SELECT session_id, enrollment_id, contact_id, case_no,
       '<Added>Registry indicates previously unreported enrollment (' || import_status || '): '
           || strftime(import_start, ' (%b %Y start)') AS message
FROM crm_merge
WHERE case_no BETWEEN 18 AND 21
UNION ALL
SELECT session_id, enrollment_id, contact_id, case_no,
       concat_ws(
           ' and ',
           CASE WHEN case_no <= 28 THEN '<Warning>' || crm_status || ' enrollment not confirmed by Registry' END,
           corrections
       ) || ': ' || coalesce(account_name, '') || coalesce(strftime(crm_start, ' (%b %Y start)'), '')
FROM crm_merge JOIN crm_corrections USING (enrollment_id) LEFT JOIN crm_accounts USING (account_id)
WHERE case_no BETWEEN 25 AND 28 OR (case_no IN (29, 30) AND corrections IS NOT NULL)
