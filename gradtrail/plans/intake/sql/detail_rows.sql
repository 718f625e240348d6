-- The detail table with empty text as null, and with its dates and student id read.
WITH blanked AS (
    SELECT row_id, feed, snapshot_date, nullif(COLUMNS(* EXCLUDE (row_id, feed, snapshot_date)), '')
    FROM registry_detail
), dated AS (
    SELECT *, list_transform(
        [enrollment_begin, enrollment_end, graduation_date, high_school_grad_date],
        lambda t: CASE WHEN regexp_full_match(t, '[0-9]{8}') AND t >= '0001' THEN try_strptime(t, '%Y%m%d')::DATE END
    ) AS dates
    FROM blanked
)
SELECT * EXCLUDE (dates), trim(your_unique_identifier, '_') AS student_id,
       dates[1] AS began_on, dates[2] AS ended_on, dates[3] AS graduated_on, dates[4] AS left_school_on
FROM dated
