SELECT batch, s.your_unique_identifier || s.college_code_branch || island AS bout_id,
       max(s.your_unique_identifier) AS your_unique_identifier, max(s.college_code_branch) AS college_code_branch,
       max(college_name) AS college_name, max(two_year_4_year) AS two_year_4_year,
       max(public_private) AS public_private, min(begin_date) AS start_date, max(end_date) AS end_date,
       max(snapshot_date) AS verified_date,
       CASE WHEN bool_or(graduated = 'Y') THEN 'Y' WHEN bool_or(graduated = 'N') THEN 'N' END AS graduated,
       first(enrollment_status ORDER BY s.end_date DESC NULLS LAST, row_id DESC) AS enrollment_status,
       max(degree_title) AS degree_title,
       first(major ORDER BY s.end_date DESC NULLS LAST, row_id DESC) AS major,
       count(*) AS source_rows
FROM spells s
GROUP BY 1, 2
