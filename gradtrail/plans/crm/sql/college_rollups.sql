SELECT account_id, account_name, count(*) FILTER (status = 'Attending') AS attending,
       count(*) FILTER (status = 'Graduated') AS graduated, count(*) FILTER (status = 'Matriculating') AS matriculating,
       count(*) FILTER (status IN ('Transferred out', 'Withdrew')) AS left_college,
       count(DISTINCT nullif(contact_id, ''))
           FILTER (status IN ('Attending', 'Graduated', 'Transferred out', 'Withdrew')) AS alumni
FROM crm_accounts LEFT JOIN crm_enrollments USING (account_id)
GROUP BY account_id, account_name
