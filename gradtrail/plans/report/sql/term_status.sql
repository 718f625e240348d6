SELECT contact_id, check_no, check_date,
       CASE WHEN earned_masters IS NOT NULL THEN 'Grad Degree' WHEN enrolled_masters IS NOT NULL THEN 'Master''s'
            WHEN earned_4yr IS NOT NULL THEN '4yr Degree' WHEN enrolled_4yr IS NOT NULL THEN 'Bachelor''s'
            WHEN earned_2yr IS NOT NULL THEN '2yr Degree' WHEN enrolled_2yr IS NOT NULL THEN 'Associate''s'
            WHEN earned_trade IS NOT NULL THEN 'Trade Degree' WHEN enrolled_trade IS NOT NULL THEN 'Trade/Vocational'
       END AS status,
       coalesce(earned_masters, enrolled_masters, earned_4yr, enrolled_4yr,
                earned_2yr, enrolled_2yr, earned_trade, enrolled_trade) AS account_id,
       CASE WHEN earned_masters IS NOT NULL THEN 'Grad Degree' WHEN earned_4yr IS NOT NULL THEN '4yr Degree'
            WHEN earned_2yr IS NOT NULL THEN '2yr Degree' WHEN earned_trade IS NOT NULL THEN 'Trade Degree'
       END AS grad_status,
       coalesce(earned_masters, earned_4yr, earned_2yr, earned_trade) AS grad_account_id,
       coalesce(earned_masters, enrolled_masters, earned_4yr, enrolled_4yr, earned_2yr, enrolled_2yr) IS NOT NULL
           AS in_college,
       coalesce(earned_masters, enrolled_masters, earned_4yr, enrolled_4yr) IS NOT NULL AS in_4yr
FROM enrollment_slots
