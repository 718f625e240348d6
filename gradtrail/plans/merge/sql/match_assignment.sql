-- Walks each contact's pairs one by one, carrying the sessions and enrollments that are taken.
WITH RECURSIVE ordered AS (
    SELECT m.*, row_number() OVER (
        PARTITION BY m.contact_id ORDER BY match_rank, start_date DESC, session_id DESC, enrollment_id DESC
    ) AS n
    FROM match_candidates m JOIN registry_import USING (session_id)
), walk (contact_id, n, accepted, sessions, enrollments) AS (
    SELECT DISTINCT contact_id, 0::BIGINT, false, []::BIGINT[], []::VARCHAR[] FROM ordered
    UNION ALL
    SELECT o.contact_id, o.n,
           NOT list_contains(sessions, session_id) AND NOT list_contains(enrollments, enrollment_id) AS free,
           CASE WHEN free THEN list_append(sessions, session_id) ELSE sessions END,
           CASE WHEN free THEN list_append(enrollments, enrollment_id) ELSE enrollments END
    FROM walk w JOIN ordered o ON o.contact_id = w.contact_id AND o.n = w.n + 1
)
SELECT session_id, enrollment_id, contact_id, account_id, start_offset, match_rank
FROM ordered JOIN walk USING (contact_id, n)
WHERE accepted
