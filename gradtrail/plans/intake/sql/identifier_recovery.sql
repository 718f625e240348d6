WITH unknown AS (
    SELECT * FROM detail_rows d ANTI JOIN graduates g ON g.student_id = nullif(d.student_id, '')
), fits AS (
    SELECT DISTINCT row_id, g.student_id
    FROM unknown u
    JOIN site_history s ON s.ceeb_code = u.high_school_code
    JOIN graduates g ON g.site_id = s.site_id AND g.graduation_date = u.left_school_on
    JOIN student_history h ON h.student_id = g.student_id
    WHERE upper(u.first_name) IN (upper(h.first_name), upper(h.legal_first_name))
      AND upper(u.last_name) IN (upper(h.last_name), upper(h.legal_last_name))
)
SELECT row_id, snapshot_date, your_unique_identifier, count(student_id) AS candidates,
       CASE WHEN candidates = 1 THEN min(student_id) END AS student_id
FROM registry_detail SEMI JOIN unknown USING (row_id) LEFT JOIN fits USING (row_id)
GROUP BY row_id, snapshot_date, your_unique_identifier
