SELECT high_school, (row_number() OVER (ORDER BY high_school))::INTEGER AS list_position,
       count(DISTINCT contact_id) AS contacts, count(enrollment_id) AS enrollments,
       count(DISTINCT a.account_id) AS accounts
FROM crm_contacts LEFT JOIN crm_enrollments e USING (contact_id) LEFT JOIN crm_accounts a ON a.account_id = e.account_id
WHERE high_school <> ''
GROUP BY high_school
