SELECT case_no, CASE WHEN case_no <= 17 THEN 'both' WHEN case_no <= 21 THEN 'import' ELSE 'crm' END AS side,
       count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, case_no))::INTEGER AS list_position
FROM crm_merge
WHERE case_no IS NOT NULL
GROUP BY case_no
