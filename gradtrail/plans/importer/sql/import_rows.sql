SELECT row_id, nullif(your_unique_identifier[:-2], '') AS student_id, high_school_grad_date[:4] AS hs_class,
       nullif(l.nces_id, '') AS nces_id, nullif(l.college_name, '') AS college_name,
       began_on AS start_date, ended_on AS end_date, graduated_on AS grad_date,
       last_name, first_name, record_found_y_n, two_year_4_year, enrollment_status, graduated, degree_title, major
FROM newest_snapshot LEFT JOIN listed_codes USING (college_code_branch) LEFT JOIN college_list l USING (line_no)
