-- The records with 23 fields in the files with a sound header.
SELECT file_id, record_no,
       fields[1] AS your_unique_identifier, fields[2] AS first_name, fields[3] AS middle_name, fields[4] AS last_name,
       fields[5] AS name_suffix, fields[6] AS requester_return_field, fields[7] AS record_found_y_n,
       fields[8] AS high_school_code, fields[9] AS high_school_grad_date, fields[10] AS college_code_branch,
       fields[11] AS college_name, fields[12] AS college_state, fields[13] AS two_year_4_year,
       fields[14] AS public_private, fields[15] AS enrollment_begin, fields[16] AS enrollment_end,
       fields[17] AS enrollment_status, fields[18] AS graduated, fields[19] AS graduation_date,
       fields[20] AS degree_title, fields[21] AS major, fields[22] AS college_sequence, fields[23] AS program_code
FROM delivered_records
WHERE header_ok AND record_no > 0 AND len(fields) = 23
