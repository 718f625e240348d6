WITH pairs AS (
    SELECT contact_id, check_no, check_date, enrollment_id, account_id,
           status IN ('Attending', 'Graduated', 'Withdrew', 'Transferred out') AND start_date <= check_date
               AND (end_date IS NULL OR end_date >= check_date) AS covers,
           status = 'Graduated' AND end_date <= check_date AS earned,
           degree_type = 'Master''s' AS masters, degree_type = 'Bachelor''s' AS four,
           degree_type IN ('Associate''s', 'Associate''s or Certificate (TBD)') AS two,
           degree_type IN ('Certificate', 'Trade/Vocational') AS trade
    FROM report_contacts JOIN check_calendar USING (hs_class) LEFT JOIN typed_enrollments USING (contact_id)
)
SELECT contact_id, check_no, check_date, count(*) FILTER (covers) AS enrolled_count,
       last(account_id ORDER BY enrollment_id) FILTER (covers AND masters) AS enrolled_masters,
       last(account_id ORDER BY enrollment_id) FILTER (covers AND four) AS enrolled_4yr,
       last(account_id ORDER BY enrollment_id) FILTER (covers AND two) AS enrolled_2yr,
       last(account_id ORDER BY enrollment_id) FILTER (covers AND trade) AS enrolled_trade,
       last(account_id ORDER BY enrollment_id) FILTER (earned AND masters) AS earned_masters,
       last(account_id ORDER BY enrollment_id) FILTER (earned AND four) AS earned_4yr,
       last(account_id ORDER BY enrollment_id) FILTER (earned AND two) AS earned_2yr,
       last(account_id ORDER BY enrollment_id) FILTER (earned AND trade) AS earned_trade
FROM pairs
GROUP BY contact_id, check_no, check_date
