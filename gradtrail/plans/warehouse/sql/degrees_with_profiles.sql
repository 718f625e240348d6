-- Both versions of the degree records in the published layout.
SELECT awards_only, as_of, p.* EXCLUDE (graduation_date),
       year(d.graduation_date + INTERVAL 5 MONTH)::INTEGER AS college_graduation_year,
       college_name, two_year_4_year AS college_type, public_private AS college_funding, degree_type,
       degree_title AS degree_text, major, college_code_branch AS college_id
FROM degree_versions d JOIN graduate_profiles p ON p.student_id = d.student_id
