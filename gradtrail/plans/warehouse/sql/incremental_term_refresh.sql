WITH earlier AS (
    SELECT * EXCLUDE (with_newest) FROM term_versions WHERE NOT with_newest
), changed AS (
    SELECT * FROM term_enrollments EXCEPT SELECT * FROM earlier
)
SELECT t.*, CASE WHEN e.term IS NULL THEN 'inserted' WHEN c.term IS NULL THEN 'kept' ELSE 'updated' END AS change_kind
FROM term_enrollments t
LEFT JOIN earlier e ON e.student_id = t.student_id AND e.term = t.term
LEFT JOIN changed c ON c.student_id = t.student_id AND c.term = t.term
