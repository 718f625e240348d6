SELECT contact_id, attending_count, new_enrolled_at AS enrolled_at, max(last_modified) AS last_change
FROM currently_enrolled_fix JOIN crm_enrollments USING (contact_id)
WHERE status = 'Attending'
GROUP BY ALL
