-- Lists every single day of every term.
WITH stopped AS (
    SELECT student_id, hs_class, nces_id AS last_nces_id, end_date AS left_on
    FROM import_sessions
    WHERE student_id NOT IN (SELECT student_id FROM import_status WHERE status IN ('Graduated', 'Attending'))
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY end_date DESC, session_id DESC) = 1
), term_days AS (
    SELECT student_id, nces_id, coalesce(list_position(['L', 'H', 'Q', 'F'], enrollment_status), 0) / 4 AS share,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM import_rows SEMI JOIN stopped USING (student_id)
    WHERE nces_id IS NOT NULL AND coalesce(record_found_y_n, '') <> 'N'
), college_days AS (
    SELECT student_id, nces_id, day, max(share) AS share FROM term_days GROUP BY ALL
), days AS (
    SELECT student_id, day, count(*) AS colleges, least(sum(share), 1) AS share FROM college_days GROUP BY ALL
), totals AS (
    SELECT stopped.*, count(day) AS enrolled_days, count(*) FILTER (colleges > 1) AS concurrent_days,
           coalesce(sum(share), 0) AS full_time_days
    FROM stopped LEFT JOIN days USING (student_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY hs_class ORDER BY full_time_days DESC, student_id) AS call_order FROM totals
