SELECT degree_title, two_year_4_year, degree_type, count(*) AS records
FROM degree_versions
WHERE NOT awards_only
GROUP BY ALL
