SELECT college_code_branch, last(college_name ORDER BY snapshot_date, row_id) AS college_name,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS row_count
FROM detail_rows JOIN listed_codes USING (college_code_branch)
WHERE line_no IS NULL
GROUP BY college_code_branch
