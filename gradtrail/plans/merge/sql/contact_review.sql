SELECT contact_id, true AS needs_review, count(*) AS flags,
       string_agg(message, '; ' ORDER BY case_no, session_id DESC, enrollment_id DESC) AS review_reason
FROM (
    SELECT * FROM near_match_flags
    UNION ALL SELECT * FROM date_conflict_flags
    UNION ALL SELECT * FROM one_sided_flags
)
WHERE contact_id <> 'N/A'
GROUP BY contact_id
