SELECT hs_class, count(*) AS imported_sessions,
       (SELECT count(*) FROM merge_scope m WHERE m.hs_class = s.hs_class) AS crm_enrollments
FROM import_sessions s
WHERE hs_class IS NOT NULL
GROUP BY hs_class
