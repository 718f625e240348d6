WITH terms AS (
    SELECT *, began_on - max(ended_on) OVER (
        PARTITION BY student_id, college_code_branch ORDER BY began_on, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS break_days
    FROM detail_rows
    WHERE graduated = 'N' AND student_id IS NOT NULL AND college_code_branch IS NOT NULL AND began_on <= ended_on
), numbered AS (
    SELECT *, count(CASE WHEN break_days > 131 THEN 1 END) OVER (
        PARTITION BY student_id, college_code_branch ORDER BY began_on, row_id
    ) AS stay
    FROM terms
)
SELECT student_id, college_code_branch, min(began_on) AS start_date, max(ended_on) AS end_date,
       max(snapshot_date) AS last_seen, count(*) AS reports
FROM numbered
GROUP BY student_id, college_code_branch, stay
