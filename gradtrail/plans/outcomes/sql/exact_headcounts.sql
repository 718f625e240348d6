-- What the headcount sketches estimate.
SELECT college_code_branch, year(began_on + INTERVAL 5 MONTH)::INTEGER AS academic_year, count(*) AS row_count,
       count(DISTINCT student_id) AS students
FROM detail_rows
WHERE student_id IS NOT NULL AND college_code_branch IS NOT NULL AND began_on IS NOT NULL
GROUP BY GROUPING SETS ((college_code_branch, academic_year), (college_code_branch))
