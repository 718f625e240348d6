SELECT student_id, college_code_branch, began_on AS begin_date,
       last(ended_on ORDER BY snapshot_date, row_id) AS end_date,
       last(enrollment_status ORDER BY snapshot_date, row_id) AS enrollment_status,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS reports
FROM detail_rows
WHERE graduated = 'N' AND student_id IS NOT NULL AND college_code_branch IS NOT NULL AND began_on IS NOT NULL
GROUP BY student_id, college_code_branch, began_on
