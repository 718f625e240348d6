WITH pairs AS (
    SELECT session_id, enrollment_id, c.degree_type AS crm_type, i.degree_type AS import_type,
           nullif(college_type, '') AS kind
    FROM match_assignment m JOIN crm_accounts USING (account_id)
    JOIN registry_import i USING (session_id) JOIN typed_enrollments c USING (enrollment_id)
)
SELECT * EXCLUDE (kind),
       CASE WHEN kind = 'Military Enlistment' THEN 'Employment'
            WHEN crm_type IS NULL THEN import_type
            WHEN (kind NOT LIKE '%4%' OR (kind IS NULL AND import_type LIKE 'A%')) AND crm_type[1] NOT IN ('A', 'C')
                THEN import_type
            ELSE crm_type END AS degree_type,
       crm_type IS NOT NULL AND degree_type IS DISTINCT FROM crm_type AS changed
FROM pairs
