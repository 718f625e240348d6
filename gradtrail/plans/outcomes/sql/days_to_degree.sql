-- Each college's sorted values, of which the quartiles of the time to a degree are estimated.
SELECT college_code_branch, list(days ORDER BY days) AS days
FROM (
    SELECT college_code_branch, min(graduated_on - left_school_on) AS days
    FROM detail_rows
    WHERE graduated = 'Y' AND student_id IS NOT NULL AND college_code_branch IS NOT NULL
    GROUP BY college_code_branch, student_id
)
WHERE days IS NOT NULL
GROUP BY college_code_branch
