SELECT contact_id, r.hs_class, r.high_school, last_name,
       r.hs_class || ' ' || regexp_replace(r.high_school[:18], '[.?!"''*/\[\]:]', '_', 'g') AS piece_label,
       row_number() OVER (
           PARTITION BY piece_label ORDER BY r.high_school || r.hs_class || last_name || contact_id, contact_id
       ) AS piece_position
FROM report_contacts r JOIN crm_contacts USING (contact_id)
