WITH spellings AS (
    SELECT name, array_to_string(list_transform(
        range(1, length(name) + 1),
        lambda n: CASE WHEN n > 1 AND regexp_matches(name[n - 1], '\pL') THEN lower(name[n]) ELSE upper(name[n]) END
    ), '') AS titled
    FROM (SELECT last_name AS name FROM import_sessions UNION SELECT first_name FROM import_sessions)
)
SELECT session_id, s.student_id, l.titled AS last_name, f.titled AS first_name, hs_class, s.nces_id, college_name,
       coalesce((SELECT max(contact_id) FROM crm_contacts WHERE network_student_id = s.student_id), 'N/A')
           AS contact_id,
       coalesce((SELECT max(account_id) FROM crm_accounts a WHERE a.nces_id = s.nces_id), 'N/A') AS account_id,
       s.start_date, CASE WHEN status <> 'Attending' THEN s.end_date END AS end_date, status, degree_type,
       'Registry' AS data_source, verified_date, degree_title AS degree_text, major AS major_text, enrollment_status
FROM import_sessions s JOIN import_status USING (session_id)
LEFT JOIN spellings l ON l.name = s.last_name
LEFT JOIN spellings f ON f.name = s.first_name
