WITH days AS (
    SELECT hs_class, unnest(generate_series(make_date(hs_class, 10, 15), DATE '2024-10-31', INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT hs_class FROM report_contacts)
)
SELECT hs_class, (row_number() OVER so_far - 1)::INTEGER AS check_no, d AS check_date,
       CASE WHEN month(d) <> 8 THEN count(nullif(month(d), 8)) OVER so_far END::INTEGER AS semester
FROM days
WHERE strftime(d, '%m-%d') IN ('01-20', '08-31', '10-15')
WINDOW so_far AS (PARTITION BY hs_class ORDER BY d)
