SELECT batch, max(bout_id) AS bout_id, your_unique_identifier, max(college_code_branch) AS college_code_branch,
       college_name, max(two_year_4_year) AS two_year_4_year, max(public_private) AS public_private,
       min(start_date) AS start_date, max(end_date) AS end_date, max(verified_date) AS verified_date,
       max(graduated) AS graduated, max(enrollment_status) AS enrollment_status, max(degree_title) AS degree_title,
       max(major) AS major, min(previous_end) AS previous_end, count(*)::INTEGER AS bouts
FROM bout_families
WHERE generation <= 1
GROUP BY batch, your_unique_identifier, college_name, family
