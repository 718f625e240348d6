-- The sessions with their statuses, found by walking each student's sessions one by one.
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER student AS n, lead(start_date) OVER student AS next_start,
           (SELECT max(snapshot_date) FROM newest_snapshot) AS verified_date
    FROM sessions_by_gap
    WINDOW student AS (PARTITION BY gap_days, student_id ORDER BY start_date, session_id)
), walk AS (
    SELECT gap_days, student_id, n, end_date AS anchor_end FROM ordered WHERE n = 1
    UNION ALL
    SELECT o.gap_days, o.student_id, o.n, CASE WHEN o.start_date > anchor_end THEN o.end_date ELSE anchor_end END
    FROM walk w JOIN ordered o ON o.gap_days = w.gap_days AND o.student_id = w.student_id AND o.n = w.n + 1
)
SELECT *, CASE WHEN graduated = 'Y' THEN 'Graduated'
               WHEN coalesce(last_status, '') <> 'W' AND verified_date - end_date <= gap_days THEN 'Attending'
               WHEN end_date >= anchor_end AND (next_start IS NULL OR next_start - end_date > gap_days) THEN 'Withdrew'
               ELSE 'Transferred out' END AS status
FROM ordered JOIN walk USING (gap_days, student_id, n)
