WITH latest AS (
    SELECT * FROM detail_rows
    WHERE student_id IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY student_id)
)
SELECT student_id, snapshot_date AS as_of,
       CASE WHEN bool_or(graduated = 'Y') THEN 'Graduated'
            WHEN bool_or(coalesce(enrollment_status, '') <> 'W' AND ended_on >= snapshot_date - 131) THEN 'Attending'
            WHEN bool_or(record_found_y_n = 'Y') THEN 'Left' ELSE 'Not found' END AS standing,
       max(ended_on) AS last_end, count(*) AS current_rows
FROM latest
GROUP BY student_id, snapshot_date
