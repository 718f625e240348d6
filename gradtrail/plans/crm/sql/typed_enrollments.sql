WITH dated AS (
    SELECT *, list_transform(
        [start_date, end_date, verified_date],
        lambda t: CASE WHEN contains(t, '0000') THEN NULL
                       WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
                       WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y')
                  END::DATE
    ) AS dates
    FROM crm_enrollments
)
SELECT enrollment_id, nullif(contact_id, '') AS contact_id, nullif(account_id, '') AS account_id,
       dates[1] AS start_date, dates[2] AS end_date, dates[3] AS verified_date, nullif(status, '') AS status,
       nullif(degree_type, '') AS degree_type, nullif(data_source, '') AS data_source,
       nullif(degree_text, '') AS degree_text, nullif(major_text, '') AS major_text
FROM dated
