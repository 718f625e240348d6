SELECT row_id, batch, your_unique_identifier, college_code_branch, college_name,
       begin_date, end_date, previous_end, island
FROM spells
