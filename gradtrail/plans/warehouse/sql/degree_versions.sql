-- The typed degree records twice: from awards only, and from all direct rows as well.
WITH records AS (
    SELECT awards_only, student_id, college_name, degree_title, max(snapshot_date) AS as_of,
           max(graduated_on) AS graduation_date, max(college_code_branch) AS college_code_branch,
           max(public_private) AS public_private, max(two_year_4_year) AS two_year_4_year, max(major) AS major
    FROM (SELECT *, unnest([true, false]) AS awards_only FROM detail_rows)
    WHERE student_id IS NOT NULL AND (graduated = 'Y' OR (feed <> 'legacy' AND NOT awards_only))
    GROUP BY awards_only, student_id, college_name, degree_title
)
SELECT *, CASE WHEN contains(degree_title, 'CERT') THEN 'Certificate'
               WHEN degree_title[:1] = 'B' OR degree_title = 'ACHELOR OF ARTS' THEN 'Bachelors'
               WHEN regexp_matches(degree_title, '^(ASSO|AA)') THEN 'Associates'
               WHEN regexp_matches(degree_title, '^(MAST|MB|MS)') THEN 'Masters'
               WHEN degree_title[:2] = 'JD' THEN 'Juris Doctor (Law)'
               WHEN degree_title IS NULL AND two_year_4_year = '4-year' THEN 'Bachelors'
               WHEN degree_title IS NULL AND two_year_4_year = '2-year' THEN 'Associates'
               ELSE 'Some Other Post-Secondary Education' END AS degree_type
FROM records
QUALIFY degree_title IS NOT NULL OR major IS NOT NULL
     OR count(degree_title) OVER (PARTITION BY awards_only, student_id, college_name) = 0
