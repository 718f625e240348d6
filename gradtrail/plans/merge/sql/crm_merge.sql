SELECT i.session_id, c.enrollment_id,
       CASE WHEN match_rank IS NOT NULL THEN match_rank
            WHEN i.session_id IS NOT NULL
                THEN 17 + list_position(['Attending', 'Graduated', 'Transferred out', 'Withdrew'], i.status)
            ELSE coalesce(
                21 + list_position(['Employment', 'Trade/Vocational', 'Certificate'], c.degree_type),
                24 + list_position(
                    ['Attending', 'Withdrew', 'Transferred out', 'Graduated', 'Matriculating', '',
                     'Did not matriculate'],
                    coalesce(c.status, '')))
       END::INTEGER AS case_no,
       coalesce(i.contact_id, c.contact_id) AS contact_id, coalesce(i.account_id, c.account_id) AS account_id,
       i.start_date AS import_start, i.end_date AS import_end, i.status AS import_status,
       c.start_date AS crm_start, c.end_date AS crm_end, c.status AS crm_status
FROM registry_import i
LEFT JOIN match_assignment m ON m.session_id = i.session_id
FULL JOIN merge_scope c ON c.enrollment_id = m.enrollment_id
