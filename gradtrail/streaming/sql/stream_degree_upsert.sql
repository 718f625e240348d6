SELECT student_id, college_name, degree_title, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       max(graduated_on) AS graduation_date, max(major) AS major, count(*) AS reports
FROM detail_rows
WHERE graduated = 'Y' AND student_id IS NOT NULL
GROUP BY student_id, college_name, degree_title
