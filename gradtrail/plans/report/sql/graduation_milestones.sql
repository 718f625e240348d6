WITH milestones AS (
    SELECT hs_class, check_no, (check_no + 1) // 3 || ' years' AS years_out
    FROM check_calendar
    WHERE check_no IN (8, 11, 14, 17)
    UNION ALL
    SELECT hs_class, max(check_no), '6+ years' FROM check_calendar WHERE check_no >= 18 GROUP BY hs_class
)
SELECT hs_class, high_school, is_total, years_out, check_date, count(*) AS students,
       avg(if(grad_status = '4yr Degree', 1, 0)) AS grad_4yr, avg(if(grad_status = '2yr Degree', 1, 0)) AS grad_2yr,
       avg(if(grad_status = 'Grad Degree', 1, 0)) AS grad_masters, grad_4yr + grad_masters AS grad_4yr_or_masters,
       avg(if(grad_status = 'Trade Degree', 1, 0)) AS grad_trade, avg(if(grad_status IS NULL, 1, 0)) AS no_degree
FROM group_statuses JOIN milestones USING (hs_class, check_no)
GROUP BY hs_class, high_school, is_total, years_out, check_date
