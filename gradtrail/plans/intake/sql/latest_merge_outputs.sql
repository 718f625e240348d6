WITH outputs AS (
    SELECT folder, file_name[:-16] AS kind, try_strptime(file_name[-14:-5], '%m_%d_%Y')::DATE AS file_date,
           file_id, file_name
    FROM delivered_files
    WHERE regexp_full_match(file_name, '(enr_update|new_enr)_[0-9]{2}_[0-9]{2}_[0-9]{4}\.csv')
)
SELECT *, count(*) OVER (PARTITION BY folder, kind) AS candidates
FROM outputs
WHERE file_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, kind ORDER BY file_date DESC, file_id DESC) = 1
