-- Lists every link between two entries, and follows the links to their ends.
WITH RECURSIVE entered AS (
    SELECT t.enrollment_id, t.contact_id AS old_contact_id, t.account_id, t.degree_type, t.start_date, e.last_modified,
           coalesce((SELECT max(b.contact_id) FROM crm_contacts a JOIN crm_contacts b USING (network_student_id)
                     WHERE a.contact_id = t.contact_id AND network_student_id <> ''), t.contact_id) AS contact_id
    FROM typed_enrollments t JOIN crm_enrollments e USING (enrollment_id)
), links AS (
    SELECT a.enrollment_id AS one, b.enrollment_id AS other
    FROM entered a JOIN entered b USING (contact_id, account_id)
    WHERE a.degree_type IS NOT DISTINCT FROM b.degree_type AND abs(a.start_date - b.start_date) < 60
), reached (origin, member) AS (
    SELECT enrollment_id, enrollment_id FROM entered
    UNION
    SELECT origin, other FROM reached JOIN links ON one = member
), stays AS (
    SELECT origin, count(*) AS entries, last(member ORDER BY last_modified, member) AS kept_id
    FROM reached JOIN entered ON enrollment_id = member
    GROUP BY origin
)
SELECT enrollment_id, old_contact_id, contact_id, account_id, kept_id, entries,
       CASE WHEN enrollment_id <> kept_id THEN 'removed' WHEN contact_id <> old_contact_id THEN 'moved'
            ELSE 'kept' END AS action
FROM entered JOIN stays ON origin = enrollment_id
