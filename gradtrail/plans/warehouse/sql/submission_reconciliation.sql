WITH sent AS (
    SELECT student_id, strptime(max(graduation_date), '%Y%m%d')::DATE AS graduation_date, count(*) AS n
    FROM submission_file GROUP BY 1
), answered AS (
    SELECT student_id, count(*) AS n, bool_or(record_found_y_n = 'Y') AS is_found FROM newest_snapshot GROUP BY 1
), ever_found AS (
    SELECT student_id, max(snapshot_date) AS last_found FROM detail_rows WHERE record_found_y_n = 'Y' GROUP BY 1
)
SELECT student_id, graduation_date, coalesce(sent.n, 0) AS submitted_rows, coalesce(answered.n, 0) AS returned_rows,
       last_found,
       CASE WHEN sent.n IS NULL THEN 'not submitted' WHEN answered.n IS NULL THEN 'not returned'
            WHEN is_found THEN 'found' WHEN last_found IS NULL THEN 'never found' ELSE 'no longer found' END AS outcome
FROM sent FULL JOIN answered USING (student_id) LEFT JOIN ever_found USING (student_id)
WHERE student_id <> ''
