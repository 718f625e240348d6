SELECT batch, bout_id, your_unique_identifier, college_name, start_date, end_date,
       coalesce(graduated = 'Y', false) AS graduated, 'chained' AS reason
FROM bout_families
WHERE generation > 1
UNION ALL
SELECT batch, bout_id, your_unique_identifier, college_name, start_date, end_date, coalesce(graduated = 'Y', false),
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'undated' ELSE 'six months' END
FROM overlap_merge
WHERE start_date IS NULL OR end_date IS NULL OR date_diff('month', start_date, end_date) = 6
