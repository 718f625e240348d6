-- Every college code with its branch key and the line of the college list that describes it, if any.
WITH keyed AS (
    SELECT DISTINCT college_code_branch, regexp_full_match(college_code_branch, '[0-9]+-[0-9]+') AS well_formed,
           CASE WHEN well_formed THEN ltrim(replace(college_code_branch, '-', ''), '0') END AS branch_key,
           CASE WHEN well_formed THEN ltrim(split_part(college_code_branch, '-', 1) || '00', '0') END AS main_key
    FROM registry_detail
    WHERE college_code_branch <> ''
)
SELECT college_code_branch, branch_key, coalesce(
    (SELECT max(line_no) FROM college_list WHERE nullif(opeid, '') = branch_key),
    (SELECT max(line_no) FROM college_list WHERE nullif(opeid, '') = main_key)
) AS line_no
FROM keyed
