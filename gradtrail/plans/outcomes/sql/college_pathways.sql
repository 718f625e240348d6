WITH students AS (
    SELECT list(coalesce(two_year_4_year, 'Unknown') ORDER BY s.start_date, session_id) AS levels,
           bool_or(status = 'Graduated') AS has_degree, bool_or(status = 'Attending') AS attends,
           bool_or(status = 'Graduated' AND degree_type = 'Bachelor''s') AS has_bachelors
    FROM import_sessions s JOIN import_status USING (session_id)
    GROUP BY s.student_id
)
SELECT array_to_string(list_filter(levels, lambda l, n: n = 1 OR l <> levels[n - 1]), ' > ') AS pathway,
       count(*) AS students, count(*) FILTER (has_degree) AS graduated, count(*) FILTER (has_bachelors) AS bachelors,
       count(*) FILTER (attends AND NOT has_degree) AS still_attending
FROM students
GROUP BY 1
