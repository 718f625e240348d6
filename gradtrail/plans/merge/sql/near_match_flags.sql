SELECT session_id, enrollment_id, contact_id, case_no,
       CASE WHEN case_no = 4 THEN '<Changed>New unreported graduation (was ' || coalesce(crm_status, 'None') || ')'
            WHEN case_no = 7 THEN '<Not changed>Registry indicates actually enrolled (currently ' || crm_status || ')'
            WHEN case_no IN (8, 10) THEN '<Not changed>Graduation not confirmed (' || import_status || ' in Registry)'
            WHEN case_no = 9 THEN '<Not changed>Registry indicates still attending (currently ' || crm_status || ')'
            WHEN case_no = 11 THEN '<Changed>New unreported left college'
            WHEN case_no = 12
                THEN '<Not changed>Registry indicates actually enrolled then withdrew (currently ' || crm_status || ')'
            ELSE '<Changed>Changed enrollment type from ' || crm_type || ' to ' || coalesce(degree_type, 'None') END
       || ': ' || account_name ||
       CASE WHEN case_no = 4 THEN strftime(import_end, ' (%b %Y)')
            WHEN case_no = 9 AND crm_end IS NOT NULL
                THEN strftime(import_start, ' (%b %Y start currently ') || strftime(crm_end, '%m/%d/%Y end)')
            ELSE strftime(import_start, ' (%b %Y start)') END AS message
FROM crm_merge JOIN degree_reconciliation USING (session_id, enrollment_id) JOIN crm_accounts USING (account_id)
WHERE case_no <= 12 AND (changed OR case_no NOT IN (1, 2, 3, 5, 6))
