WITH RECURSIVE names AS (
    SELECT DISTINCT college_code_branch AS code, college_name AS name
    FROM detail_rows
    WHERE regexp_full_match(college_code_branch, '[0-9]+-[0-9]+')
), marks AS (
    SELECT code, 'name ' || name AS mark FROM names UNION SELECT code, 'main ' || split_part(code, '-', 1) FROM names
), reach AS (
    SELECT code, code AS other FROM names
    UNION
    SELECT r.code, b.code FROM reach r JOIN marks a ON a.code = r.other JOIN marks b ON b.mark = a.mark
)
SELECT code AS college_code_branch, min(other) AS group_code, count(DISTINCT other) AS group_size,
       count(DISTINCT name) AS name_count
FROM reach JOIN names USING (code)
GROUP BY code
