WITH letters (status, letter) AS (
    VALUES ('Graduated', 'G'), ('Attending', 'A'), ('Transferred out', 'L'), ('Withdrew', 'L'),
           ('Matriculating', 'M'), ('Did not matriculate', 'M')
), pairs AS (
    SELECT session_id, enrollment_id, contact_id, account_id, (c.start_date - i.start_date)::INTEGER AS start_offset,
           i.end_date IS NOT DISTINCT FROM c.end_date AS same_end, i.status = c.status AS same_status,
           x.letter || coalesce(y.letter, '-') AS statuses
    FROM registry_import i JOIN merge_scope c USING (contact_id, account_id)
    JOIN letters x ON x.status = i.status LEFT JOIN letters y ON y.status = c.status
    WHERE contact_id <> 'N/A' AND account_id <> 'N/A'
)
SELECT session_id, enrollment_id, contact_id, account_id, start_offset,
       CASE WHEN start_offset = 0 AND same_end AND same_status THEN 1
            WHEN start_offset > -60 AND start_offset < 131 THEN
                CASE WHEN same_end AND same_status THEN 2 WHEN statuses = 'GG' THEN 3 WHEN statuses LIKE 'G_' THEN 4
                     ELSE coalesce(4 + list_position(['AA', 'LL', 'AM', 'AG', 'AL', 'LG', 'LA', 'LM'], statuses), 13)
                END
            WHEN same_status THEN 14 WHEN statuses LIKE '_G' THEN 15 WHEN statuses LIKE 'G_' THEN 16
            ELSE 17 END::INTEGER AS match_rank
FROM pairs
