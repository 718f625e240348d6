WITH students AS (
    SELECT DISTINCT snapshot_date, your_unique_identifier AS id FROM detail_rows WHERE feed <> 'legacy'
), steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM students)
), compared AS (
    SELECT earlier, later, a.id
    FROM steps JOIN students a ON a.snapshot_date = earlier JOIN students b ON b.snapshot_date = later AND a.id = b.id
), terms AS (
    SELECT snapshot_date, your_unique_identifier AS id, college_code_branch, enrollment_begin,
           enrollment_end, enrollment_status
    FROM detail_rows
    WHERE feed <> 'legacy' AND graduated = 'N' AND college_code_branch IS NOT NULL AND enrollment_begin IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, id, college_code_branch, enrollment_begin)
), olds AS (
    SELECT later, t.* FROM compared c JOIN terms t ON t.snapshot_date = earlier AND t.id = c.id
), news AS (
    SELECT later, t.* FROM compared c JOIN terms t ON t.snapshot_date = later AND t.id = c.id
)
SELECT later AS snapshot_date, id AS your_unique_identifier, college_code_branch, enrollment_begin,
       CASE WHEN o.snapshot_date IS NULL THEN 'added' WHEN n.snapshot_date IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.enrollment_end AS old_end, n.enrollment_end AS new_end,
       o.enrollment_status AS old_status, n.enrollment_status AS new_status
FROM olds o FULL JOIN news n USING (later, id, college_code_branch, enrollment_begin)
WHERE change_kind <> 'changed' OR old_end IS DISTINCT FROM new_end OR old_status IS DISTINCT FROM new_status
