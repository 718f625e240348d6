SELECT college_code_branch, branch_key AS opeid, '?' AS nces_id, college_name, college_state, public_private
FROM newest_snapshot JOIN listed_codes USING (college_code_branch)
WHERE line_no IS NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY college_code_branch)
