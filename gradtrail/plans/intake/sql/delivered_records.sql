-- The fields of every record in the last copy of each delivered file. Record 0 is the header.
WITH texts AS (
    -- A BLOB cast to text shows each special byte as \xHH, which is turned into the Latin-1 character.
    SELECT file_id, array_to_string(list_transform(
        string_split(file_bytes::VARCHAR, '\x'),
        lambda part, n: CASE WHEN n = 1 THEN part ELSE chr(('0x' || part[:2])::INTEGER) || part[3:] END
    ), '') AS content
    FROM delivered_files
    WHERE file_id IN (SELECT max(file_id) FROM delivered_files GROUP BY folder, file_name)
), lists AS (
    SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records FROM texts
), numbered AS (
    SELECT file_id, unnest(range(len(records))) AS record_no, unnest(records) AS record FROM lists
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM numbered
)
SELECT *, file_id IN (
    SELECT file_id FROM split
    WHERE record_no = 0 AND list_transform(
        fields, lambda f: regexp_replace(regexp_replace(lower(f), '^2', 'two'), '[^a-z0-9]', '_', 'g')
    ) = [
        'your_unique_identifier', 'first_name', 'middle_name', 'last_name', 'name_suffix', 'requester_return_field',
        'record_found_y_n', 'high_school_code', 'high_school_grad_date', 'college_code_branch', 'college_name',
        'college_state', 'two_year_4_year', 'public_private', 'enrollment_begin', 'enrollment_end',
        'enrollment_status', 'graduated', 'graduation_date', 'degree_title', 'major', 'college_sequence', 'program_code'
    ]
) AS header_ok
FROM split
