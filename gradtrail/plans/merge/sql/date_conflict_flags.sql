WITH conflicts AS (
    SELECT *, coalesce(crm_status, '<unknown>') AS was,
           coalesce(strftime(crm_start, '%m/%d/%y'), '<unknown>') || '-'
               || coalesce(strftime(crm_end, '%m/%d/%y'), 'present') AS ours,
           strftime(import_start, '%m/%d/%y') || '-' || coalesce(strftime(import_end, '%m/%d/%y'), 'present') AS theirs,
           '(Database has ' || ours || ' and Registry has ' || theirs || ')' AS span
    FROM crm_merge JOIN crm_accounts USING (account_id)
    WHERE case_no BETWEEN 15 AND 17 OR (case_no = 14 AND crm_start IS NOT NULL)
)
SELECT session_id, enrollment_id, contact_id, case_no,
       CASE case_no
           WHEN 14 THEN '<Changed>Date discrepancy ' || span
           WHEN 15 THEN '<Not changed>Graduation not confirmed (Registry has ' || import_status
                        || ') and date discrepancy ' || span
           WHEN 16 THEN '<Changed>New unreported graduation (was ' || was || ') and date discrepancy ' || span
           ELSE '<Changed>Discrepancies (Database has ' || was || ' ' || ours
                || ' and Registry has ' || import_status || ' ' || theirs || ')'
       END || ': ' || account_name AS message
FROM conflicts
