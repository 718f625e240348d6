-- The sessions under each of three allowed gaps.
WITH usable AS (
    SELECT * REPLACE (
        coalesce(start_date, grad_date) AS start_date,
        CASE WHEN start_date IS NULL THEN grad_date ELSE end_date END AS end_date
    ), unnest([40, 131, 365]) AS gap_days
    FROM import_rows
    WHERE nces_id IS NOT NULL AND coalesce(record_found_y_n, '') <> 'N'
      AND student_id IN (SELECT student_id FROM import_rows WHERE record_found_y_n = 'Y')
), flagged AS (
    SELECT *, start_date - lag(end_date) OVER college > gap_days
              OR (lag(grad_date) OVER college IS NOT NULL AND grad_date IS NULL) AS opens
    FROM usable
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
    WINDOW college AS (PARTITION BY gap_days, student_id, nces_id ORDER BY start_date, row_id)
), numbered AS (
    SELECT *, count(CASE WHEN opens THEN 1 END) OVER college AS session_no, row_number() OVER college AS n
    FROM flagged
    WINDOW college AS (PARTITION BY gap_days, student_id, nces_id ORDER BY start_date, row_id)
)
SELECT gap_days, first(row_id ORDER BY n) AS session_id, student_id, nces_id, first(hs_class ORDER BY n) AS hs_class,
       first(college_name ORDER BY n) AS college_name, first(two_year_4_year ORDER BY n) AS two_year_4_year,
       first(last_name ORDER BY n) AS last_name, first(first_name ORDER BY n) AS first_name,
       first(start_date ORDER BY n) AS start_date, max(end_date) AS end_date, max(graduated) AS graduated,
       max(degree_title) AS degree_title, max(major) AS major, max(r.enrollment_status) AS enrollment_status,
       last(r.enrollment_status ORDER BY n) AS last_status, count(*) AS source_rows
FROM numbered r
GROUP BY gap_days, student_id, nces_id, session_no
