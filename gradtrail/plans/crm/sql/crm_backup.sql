-- Every column of the three tables, also of an empty one, with the figures of its values.
WITH cells AS (
    SELECT 'crm_contacts' AS table_name, * FROM (
        SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM crm_contacts UNION ALL BY NAME SELECT false AS is_real
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
    UNION ALL
    SELECT 'crm_accounts', * FROM (
        SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM crm_accounts UNION ALL BY NAME SELECT false AS is_real
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
    UNION ALL
    SELECT 'crm_enrollments', * FROM (
        SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM crm_enrollments UNION ALL BY NAME SELECT false AS is_real
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
)
SELECT table_name, column_name, '10_31_2024' AS backup_folder, count(*) FILTER (is_real) AS row_count,
       count(nullif(cell, '')) AS filled_count,
       CASE WHEN column_name NOT IN ('first_generation', 'low_income', 'special_education', 'highest_act', 'hs_gpa',
                                     'needs_review', 'last_modified')
            THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM cells
GROUP BY table_name, column_name
