WITH semesters AS (
    SELECT hs_class, semester, count(*) AS students, avg(in_college::INTEGER) AS any_college,
           avg(in_4yr::INTEGER) AS four_year
    FROM group_statuses
    WHERE NOT is_total AND semester IS NOT NULL
    GROUP BY ALL
)
SELECT hs_class, 'BA/AA' AS measure, students, list(any_college ORDER BY semester) AS shares FROM semesters GROUP BY ALL
UNION ALL
SELECT hs_class, 'BA', students, list(four_year ORDER BY semester) FROM semesters GROUP BY ALL
