SELECT DISTINCT degree_title,
       CASE degree_title[1] WHEN 'A' THEN 'Associate''s' WHEN 'B' THEN 'Bachelor''s' WHEN 'C' THEN 'Certificate'
                            WHEN 'M' THEN 'Master''s' ELSE '?' END AS guessed_type
FROM newest_snapshot s
WHERE degree_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM degree_list l WHERE l.degree_title = s.degree_title)
