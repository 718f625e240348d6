-- Every case and application also has the cell ('', ''), so that a case without conditions meets all.
WITH cases AS (
    SELECT case_name, coalesce(cells, []) AS cells FROM odds_cases
    WHERE case_name <> '' AND case_name NOT LIKE '#%'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY case_name)
), conditions AS (
    SELECT case_name, cells[2 * n + 1] || ' is' AS tested, cells[2 * n + 2] AS wanted
    FROM (SELECT *, unnest(range(len(cells) // 2)) AS n FROM cases)
    UNION
    SELECT case_name, '', '' FROM cases
), offered AS (
    SELECT result_id, name || ' is' AS tested, wanted
    FROM admission_results UNPIVOT (wanted FOR name IN (COLUMNS(* EXCLUDE (result_id))))
    UNION ALL
    SELECT result_id, '', '' FROM admission_results
)
SELECT case_name, result_id
FROM conditions c JOIN offered USING (tested, wanted)
GROUP BY case_name, result_id
HAVING count(*) = (SELECT count(*) FROM conditions a WHERE a.case_name = c.case_name)
