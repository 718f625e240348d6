SELECT high_school, * EXCLUDE (high_school, is_total)
FROM cohort_summary
WHERE NOT is_total
  AND high_school = (SELECT high_school FROM report_contacts GROUP BY 1 ORDER BY count(*) DESC, high_school LIMIT 1)
