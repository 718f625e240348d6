WITH shares AS (
    SELECT hs_class, high_school, is_total, check_date, count(*) AS students,
           avg(if(status = '4yr Degree', 1, 0)) AS grad_4yr, avg(if(status = '2yr Degree', 1, 0)) AS grad_2yr,
           avg(if(status = 'Bachelor''s', 1, 0)) AS enrolled_4yr,
           avg(if(status = 'Associate''s', 1, 0)) AS enrolled_2yr,
           avg(if(status = 'Trade/Vocational', 1, 0)) AS enrolled_trade,
           avg(if(status = 'Master''s', 1, 0)) AS enrolled_masters,
           avg(if(status = 'Grad Degree', 1, 0)) AS grad_masters, avg(if(status = 'Trade Degree', 1, 0)) AS grad_trade,
           avg(if(status IS NULL, 1, 0)) AS no_college
    FROM group_statuses
    GROUP BY ALL
)
SELECT hs_class, high_school, is_total, check_date, students, grad_4yr, grad_2yr,
       grad_4yr + grad_2yr + enrolled_masters + grad_masters AS grad_2_or_4yr,
       enrolled_4yr + enrolled_2yr AS enrolled_2_or_4yr,
       enrolled_4yr, enrolled_2yr, enrolled_trade, enrolled_masters, grad_masters, grad_trade, no_college
FROM shares
