WITH lagged AS (
    SELECT *, row_number() OVER series AS n, lag(start_date) OVER series AS previous_start,
           lag(end_date) OVER series AS previous_end
    FROM crm_bout_degrees
    WINDOW series AS (PARTITION BY your_unique_identifier, college_name ORDER BY start_date NULLS LAST, bout_id)
), placed AS (
    SELECT *, max(CASE WHEN (previous_start IS NULL AND previous_end IS NULL)
                            OR previous_end < start_date OR previous_end > end_date THEN n END)
              OVER (PARTITION BY your_unique_identifier, college_name ORDER BY n) AS family
    FROM lagged
), merged AS (
    SELECT max(bout_id) AS bout_id, your_unique_identifier, college_name, min(previous_end) AS previous_end,
           min(start_date) AS start_date, max(end_date) AS end_date, max(verified_date) AS verified_date,
           max(graduated) AS graduated, max(enrollment_status) AS enrollment_status, max(degree_title) AS degree_title,
           max(major) AS major, max(CASE WHEN n = family THEN filled_type ELSE degree_type END) AS degree_type
    FROM placed
    WHERE n - family <= 1
    GROUP BY your_unique_identifier, college_name, family
), followed AS (
    SELECT *, lead(start_date) OVER student AS next_start, lead(college_name) OVER student AS next_college
    FROM merged
    WINDOW student AS (PARTITION BY your_unique_identifier ORDER BY start_date NULLS LAST, end_date NULLS LAST, bout_id)
)
SELECT bout_id, your_unique_identifier, college_name, previous_end, start_date, end_date, next_start,
       (next_start - end_date)::INTEGER AS days_gap, verified_date,
       CASE WHEN graduated = 'Y' THEN 'Graduated'
            WHEN enrollment_status = 'W' THEN 'Withdrew'
            WHEN graduated IS NULL THEN 'Enrolled (No Detail)'
            WHEN college_name <> next_college AND days_gap < 131 THEN 'Transferred Within 131 days'
            WHEN days_gap > 131 THEN 'Transferred After 131 days'
            WHEN next_start IS NULL THEN 'Withdrew'
            WHEN enrollment_status = 'F' THEN 'Enrolled Full-time'
            WHEN enrollment_status = 'H' THEN 'Enrolled Half-time'
            WHEN enrollment_status = 'Q' THEN 'Enrolled Three Quarter-time'
            WHEN enrollment_status = 'L' THEN 'Enrolled Less Than Half-time'
            WHEN enrollment_status = 'A' THEN 'On Leave'
            ELSE 'Enrolled (No Detail)' END AS status,
       degree_type, 'Registry' AS data_source, degree_title, major, row_number() OVER (ORDER BY bout_id) AS row_index
FROM followed
