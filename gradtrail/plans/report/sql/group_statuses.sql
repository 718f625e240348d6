-- Every status once for the contact's school, and once more for the whole class if that has several schools.
WITH members AS (
    SELECT contact_id, hs_class, high_school, false AS is_total FROM report_contacts
    UNION ALL
    SELECT contact_id, hs_class, 'All', true FROM report_contacts
    WHERE hs_class IN (SELECT hs_class FROM report_contacts GROUP BY hs_class HAVING count(DISTINCT high_school) > 1)
)
SELECT * FROM members JOIN term_status USING (contact_id) JOIN check_calendar USING (hs_class, check_no, check_date)
