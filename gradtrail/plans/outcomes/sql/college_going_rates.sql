WITH students AS (
    SELECT site_id, graduation_year, student_id, bool_or(term = 'Semester 1 ' || (graduation_year + 1)) AS at_once,
           bool_or(academic_year = graduation_year + 1) AS year_1,
           bool_or(academic_year = graduation_year + 2) AS year_2
    FROM graduates LEFT JOIN term_enrollments USING (student_id)
    WHERE graduation_year IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, graduation_year, count(*) AS students, count(*) FILTER (at_once) AS first_fall,
       count(*) FILTER (year_1) AS first_year, count(*) FILTER (year_1 AND year_2) AS returned,
       first_fall / count(*) AS first_fall_rate, first_year / count(*) AS first_year_rate,
       returned / nullif(first_year, 0) AS return_rate
FROM students
GROUP BY site_id, graduation_year
