SELECT contact_id, try_cast(c.hs_class AS INTEGER) AS hs_class, high_school,
       coalesce(ethnicity, '') IN ('African American', 'Hispanic', 'Multicultural', 'Multi-Cultural',
                                   'Native American', 'Pacific Islander') AS is_aah
FROM crm_contacts c
WHERE high_school <> '' AND regexp_full_match(c.hs_class, '[0-9]{4}') AND c.hs_class BETWEEN '1900' AND '2024'
