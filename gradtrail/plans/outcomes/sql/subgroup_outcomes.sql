WITH people AS (
    SELECT p.*, is_total, if(is_total, NULL, high_school_id) AS school,
           (SELECT min(e.student_id) FROM college_enrollments e
            WHERE e.student_id = p.student_id AND academic_year = p.hs_graduation_year + 1) AS starter,
           (SELECT min(d.student_id) FROM earned_degrees d
            WHERE d.student_id = p.student_id AND degree_type IN ('Associates', 'Bachelors')
              AND college_graduation_year <= p.hs_graduation_year + 6) AS finisher
    FROM graduate_profiles p, (VALUES (false), (true)) scopes (is_total)
    WHERE hs_graduation_year IS NOT NULL
), classes AS (
    SELECT hs_graduation_year, school, is_total,
           count(DISTINCT starter) / count(DISTINCT student_id) AS starting,
           count(DISTINCT finisher) / count(DISTINCT student_id) AS finishing
    FROM people GROUP BY ALL
), members AS (
    SELECT *, unnest(['federal_race', 'gender', 'was_sed', 'was_ell', 'had_iep']) AS dimension,
           unnest([federal_race, gender, was_sed::VARCHAR, was_ell::VARCHAR, had_iep::VARCHAR]) AS value
    FROM people
), counted AS (
    SELECT hs_graduation_year, school AS high_school_id, is_total, dimension, nullif(value, '') AS subgroup,
           count(DISTINCT student_id) AS students, count(DISTINCT starter) AS enrolled,
           count(DISTINCT finisher) AS completed
    FROM members GROUP BY 1, 2, 3, 4, 5
)
SELECT counted.*, enrolled / students AS enrolled_rate, completed / students AS completed_rate,
       enrolled_rate - starting AS enrolled_gap, completed_rate - finishing AS completed_gap
FROM counted JOIN classes USING (hs_graduation_year, is_total)
WHERE high_school_id IS NOT DISTINCT FROM school
