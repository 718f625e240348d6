WITH types AS (
    SELECT degree_title, nullif(last(degree_type ORDER BY line_no), '') AS title_type FROM degree_list GROUP BY 1
    UNION ALL
    SELECT * FROM missing_degrees
)
SELECT session_id, student_id, nces_id, start_date, end_date, verified_date, status,
       CASE WHEN degree_title IS NOT NULL THEN title_type WHEN two_year_4_year LIKE '4%' THEN 'Bachelor''s'
            ELSE 'Associate''s or Certificate (TBD)' END AS degree_type
FROM statuses_by_gap LEFT JOIN types USING (degree_title)
WHERE gap_days = 131
