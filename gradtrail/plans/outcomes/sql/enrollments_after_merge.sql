-- The CRM's enrollment table as it would be exported after the merge, with the greatest ids given to the inserts.
SELECT coalesce('0' || enrollment_id, '1' || lpad((rank() OVER (ORDER BY session_id))::VARCHAR, 19, '0'))
           AS enrollment_id,
       contact_id, account_id, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date,
       verified_date::VARCHAR AS verified_date, status, degree_type, data_source, degree_text, major_text
FROM crm_upsert
