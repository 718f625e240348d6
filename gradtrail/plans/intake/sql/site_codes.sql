SELECT ceeb_code, site_short_name
FROM site_history
WHERE ceeb_code <> '' AND site_short_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ceeb_code ORDER BY academic_year DESC, site_short_name DESC) = 1
