WITH reports AS (
    SELECT file_id, folder, file_name, CASE WHEN file_name[23:24] = 'HS' THEN file_name[25:30] END AS ceeb_code
    FROM delivered_files
    WHERE file_name LIKE '%.pdf' AND file_name NOT LIKE '%ACADEMICS%'
)
SELECT r.*, CASE WHEN r.ceeb_code IS NULL THEN 'Network' ELSE site_short_name END AS scope_name,
       scope_name || file_name[38:] AS new_name
FROM reports r LEFT JOIN site_codes s ON r.ceeb_code = s.ceeb_code
