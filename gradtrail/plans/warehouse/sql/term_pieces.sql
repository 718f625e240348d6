WITH RECURSIVE spans AS (
    SELECT batch, bout_id, trim(your_unique_identifier, '_') AS student_id, start_date, end_date,
           date_diff('month', start_date, end_date) AS span
    FROM overlap_merge
), steps AS (
    SELECT batch, bout_id, 1 AS piece_no, student_id, start_date, end_date FROM spans WHERE span > 6
    UNION ALL
    SELECT batch, bout_id, piece_no + 1, student_id, (start_date + INTERVAL 5 MONTH)::DATE, end_date
    FROM steps
    WHERE start_date + INTERVAL 5 MONTH < end_date
), pieces AS (
    SELECT * REPLACE ((start_date + INTERVAL 5 MONTH)::DATE AS end_date), month(start_date) AS other_month FROM steps
    UNION ALL
    SELECT batch, bout_id, 1, student_id, start_date, end_date, month(end_date) FROM spans WHERE span < 6
)
SELECT * EXCLUDE (other_month),
       CASE WHEN month(start_date) >= 8 AND other_month >= 8 THEN 'Semester 1'
            WHEN month(start_date) <= 6 AND other_month <= 6 THEN 'Semester 2' ELSE 'Summer' END AS semester,
       (year(start_date) + (semester = 'Semester 1')::INTEGER)::INTEGER AS academic_year,
       semester || ' ' || academic_year AS term
FROM pieces
