SELECT a.account_id, count(*) AS students, avg(coalesce(grad_rate, 0)) AS projected_rate,
       avg(if(z.grad_status IN ('2yr Degree', '4yr Degree', 'Grad Degree'), 1, 0)) AS actual_rate,
       avg(if(z.grad_status IN ('2yr Degree', '4yr Degree', 'Grad Degree') AND z.grad_account_id = a.account_id, 1, 0))
           AS same_college_rate
FROM term_status a JOIN term_status z USING (contact_id) JOIN student_term_rates USING (contact_id)
WHERE a.check_no = 0 AND z.check_no = 17 AND semester = 1 AND a.account_id IS NOT NULL
GROUP BY a.account_id
