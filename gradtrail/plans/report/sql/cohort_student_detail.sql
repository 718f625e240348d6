WITH latest AS (
    SELECT * FROM term_status QUALIFY check_no = max(check_no) OVER (PARTITION BY contact_id)
)
SELECT contact_id, r.hs_class, r.high_school, last_name, first_name, network_student_id, ethnicity, gender,
       highest_act, hs_gpa, first_generation, low_income, special_education,
       CASE WHEN grad_status = 'Grad Degree' THEN 'Has grad degree'
            WHEN grad_status = '4yr Degree' THEN if(status = 'Master''s', 'Has 4yr, persuing grad', 'Has 4yr')
            WHEN grad_status = '2yr Degree' THEN if(status = 'Bachelor''s', 'Has 2yr, pursuing 4yr', 'Has 2yr')
            WHEN status = 'Bachelor''s' THEN if(grad_status IS NULL, 'Pursuing 4yr', 'Has trade, pursuing 4yr')
            WHEN status = 'Associate''s' THEN if(grad_status IS NULL, 'Pursuing 2yr', 'Has trade, pursuing 2yr')
            WHEN grad_status = 'Trade Degree' THEN 'Has trade'
            WHEN status = 'Trade/Vocational' THEN 'Pursuing trade'
            ELSE 'No college' END AS current_status,
       college_name AS initial_college_name, nces_id AS initial_nces_id, simple_type AS initial_simple_type,
       coalesce(grad_rate, 0) AS initial_grad_rate, retention_rate AS initial_retention_rate,
       persist_semesters, ba_semester
FROM report_contacts r JOIN crm_contacts USING (contact_id) JOIN latest USING (contact_id)
JOIN student_term_rates USING (contact_id) JOIN student_persistence USING (contact_id)
WHERE semester = 1
