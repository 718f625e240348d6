SELECT hs_class, high_school, is_total, semester, count(*) AS students,
       avg(in_college::INTEGER) AS share_in_college, avg(in_4yr::INTEGER) AS share_in_4yr
FROM group_statuses
WHERE semester IS NOT NULL
GROUP BY ALL
