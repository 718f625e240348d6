WITH semesters AS (
    SELECT contact_id, semester, check_date, nullif(network_student_id, '') AS student_id,
           if(month(check_date) = 10, 'Semester 1 ' || year(check_date) + 1, 'Semester 2 ' || year(check_date)) AS term
    FROM report_contacts JOIN check_calendar USING (hs_class) JOIN crm_contacts USING (contact_id)
    WHERE semester IS NOT NULL AND check_date <= (SELECT max(snapshot_date) FROM registry_detail)
), reported AS (
    SELECT student_id, term, nullif(nces_id, '') AS warehouse_nces_id, true AS is_reported
    FROM term_enrollments LEFT JOIN listed_codes ON college_code = college_code_branch
    LEFT JOIN college_list USING (line_no)
), studies AS (
    SELECT contact_id AS owner, start_date, end_date, nullif(nces_id, '') AS nces_id
    FROM typed_enrollments LEFT JOIN crm_accounts USING (account_id)
    WHERE status IN ('Attending', 'Graduated', 'Withdrew', 'Transferred out')
      AND coalesce(degree_type, '') <> 'Employment'
)
SELECT contact_id, semester, check_date, student_id, term, warehouse_nces_id, count(owner) AS crm_rows,
       CASE WHEN is_reported IS NULL THEN if(crm_rows = 0, 'neither', 'crm only')
            WHEN crm_rows = 0 THEN 'warehouse only'
            WHEN bool_or(nces_id = warehouse_nces_id) THEN 'same college'
            WHEN bool_or(nces_id <> warehouse_nces_id) THEN 'other college'
            ELSE 'unknown college' END AS verdict
FROM semesters LEFT JOIN reported USING (student_id, term)
LEFT JOIN studies ON owner = contact_id AND check_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
GROUP BY contact_id, semester, check_date, student_id, term, warehouse_nces_id, is_reported
