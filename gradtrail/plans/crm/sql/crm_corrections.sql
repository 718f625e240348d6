SELECT enrollment_id, degree_type,
       CASE WHEN coalesce(college_type, '') = '' THEN degree_type
            WHEN college_type = 'Military Enlistment' THEN 'Employment'
            WHEN contains(college_type, '4') THEN coalesce(degree_type, 'Bachelor''s')
            WHEN degree_type[1] IN ('A', 'C', 'T', 'E') THEN degree_type
            ELSE 'Associate''s or Certificate (TBD)' END AS checked_type,
       '<Warning>' || nullif(concat_ws(', ',
           CASE WHEN checked_type IS DISTINCT FROM degree_type
                THEN 'Changed Degree Type from ' || coalesce(degree_type, '<blank>') || ' to ' || checked_type END,
           CASE WHEN verified_date IS NULL THEN 'Missing Date Last Verified' END,
           CASE WHEN status IS NULL THEN 'Missing Status' END,
           CASE WHEN status = 'Matriculating' AND start_date < DATE '2024-10-31'
                THEN 'Matriculating enrollment set to start in the past (' || strftime(start_date, '%b %Y') || ')' END,
           CASE WHEN status = 'Matriculating' AND start_date IS NULL THEN 'Missing Start Date' END,
           CASE WHEN data_source IS NULL THEN 'Missing Data Source' END
       ), '') AS corrections
FROM typed_enrollments LEFT JOIN crm_accounts USING (account_id)
