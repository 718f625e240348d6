WITH race_codes (federal_race, race_code) AS (
    VALUES ('American Indian or Alaska Native', 'AM'), ('Asian', 'AS'), ('Black or African American', 'BL'),
           ('Hispanic', 'HI'), ('Native Hawaiian or Other Pacific Islander', 'PI'), ('Two or More Races', 'MU'),
           ('White', 'WH')
)
SELECT 'PD3' AS record_type, 'NO SSN' AS ssn, coalesce(legal_first_name, h.first_name) AS first_name,
       coalesce(legal_middle_name, h.middle_name) AS middle_name, coalesce(legal_last_name, h.last_name) AS last_name,
       NULL::VARCHAR AS unused_6, h.last_name AS other_last_name, h.first_name AS other_first_name,
       strftime(h.birth_date, '%Y%m%d') AS birth_date, h.student_id, 'Regular Diploma' AS diploma_type,
       strftime(g.graduation_date, '%Y%m%d') AS graduation_date, 'N' AS privacy_block, site_name, ceeb_code,
       nullif(gender, 'X') AS gender, race_code, if(is_sed, 'Y', 'N') AS is_sed,
       NULL::VARCHAR AS unused_19, NULL::VARCHAR AS unused_20, NULL::VARCHAR AS unused_21, NULL::VARCHAR AS unused_22,
       if(is_ell, 'Y', 'N') AS is_ell, NULL::VARCHAR AS unused_24, NULL::VARCHAR AS unused_25,
       if(has_iep, 'Y', 'N') AS has_iep, NULL::VARCHAR AS unused_27, 'ED' AS record_end
FROM graduates g
LEFT JOIN student_history h ON h.student_id = g.student_id AND school_date = g.graduation_date
LEFT JOIN site_history s ON s.site_id = g.site_id AND academic_year = graduation_year
LEFT JOIN race_codes USING (federal_race)
WHERE graduation_year >= 2015
