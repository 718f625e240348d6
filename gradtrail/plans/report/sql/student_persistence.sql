-- Follows the run at the first college check by check.
WITH RECURSIVE checks AS (
    SELECT *, (check_no // 3 * 2 + if(check_no % 3 = 0, 1, 2))::INTEGER AS semester
    FROM term_status JOIN enrollment_slots USING (contact_id, check_no, check_date)
), run AS (
    SELECT contact_id, check_no, semester, account_id AS first_account, earned_4yr
    FROM checks
    WHERE check_no = 0 AND account_id IS NOT NULL
    UNION ALL
    SELECT c.contact_id, c.check_no, c.semester, first_account, c.earned_4yr
    FROM run r JOIN checks c ON c.contact_id = r.contact_id AND c.check_no = r.check_no + 1
    WHERE r.earned_4yr IS NULL AND coalesce(c.earned_4yr, c.account_id) = first_account
)
SELECT contact_id, max(first_account) AS first_account, coalesce(max(r.semester), 0) AS persist_semesters,
       coalesce(min(c.semester) FILTER (c.earned_4yr IS NOT NULL), 0) AS ba_semester,
       last(c.earned_4yr ORDER BY check_no) IS NOT NULL AS has_4yr,
       last(earned_2yr ORDER BY check_no) IS NOT NULL AS has_2yr,
       last(earned_trade ORDER BY check_no) IS NOT NULL AS has_trade
FROM checks c LEFT JOIN run r USING (contact_id, check_no)
GROUP BY contact_id
