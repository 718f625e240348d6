WITH semesters AS (
    SELECT contact_id, semester, check_date, is_aah, account_id = grad_account_id AS is_grad,
           nullif(account_id, grad_account_id) AS account_id
    FROM term_status JOIN report_contacts USING (contact_id) JOIN check_calendar USING (hs_class, check_no, check_date)
    WHERE semester IS NOT NULL
), rated AS (
    SELECT contact_id, semester, check_date, account_name AS college_name, nullif(nces_id, '') AS nces_id,
           if(is_grad, 'Grad', simple_type) AS simple_type, if(is_grad, 1, grad_rate) AS grad_rate,
           if(is_grad, 1, retention_rate) AS retention_rate
    FROM semesters LEFT JOIN crm_accounts USING (account_id) LEFT JOIN college_rates USING (account_id, is_aah)
)
SELECT r.*,
       CASE WHEN r.semester > 1 THEN round(coalesce(r.grad_rate, 0) - coalesce(p.grad_rate, 0), 6) END AS rate_change
FROM rated r LEFT JOIN rated p ON p.contact_id = r.contact_id AND p.semester = r.semester - 1
