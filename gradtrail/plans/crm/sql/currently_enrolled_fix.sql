WITH recomputed AS (
    SELECT c.contact_id, count(enrollment_id) AS attending_count, nullif(currently_enrolled_at, '') AS old_enrolled_at,
           string_agg(nullif(account_name, ''), '; ' ORDER BY enrollment_id) AS new_enrolled_at
    FROM crm_contacts c
    LEFT JOIN crm_enrollments e ON e.contact_id = c.contact_id AND status = 'Attending'
    LEFT JOIN crm_accounts USING (account_id)
    GROUP BY c.contact_id, currently_enrolled_at
)
SELECT *, CASE WHEN old_enrolled_at IS DISTINCT FROM new_enrolled_at THEN 'CHANGE' ELSE 'NO CHANGE' END AS change_status
FROM recomputed
