SELECT row_id, r.student_id, college_code_branch,
       CASE WHEN r.student_id IS NULL THEN 'no student id'
            WHEN nces_id IS NULL THEN 'unknown college'
            WHEN start_date IS NULL AND grad_date IS NULL THEN 'unusable dates'
            WHEN start_date IS NOT NULL AND end_date IS NULL THEN 'unusable dates' END AS problem
FROM import_rows r JOIN newest_snapshot USING (row_id)
WHERE coalesce(r.record_found_y_n, '') <> 'N' AND problem IS NOT NULL
