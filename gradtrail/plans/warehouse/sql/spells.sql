-- The raw rows with their dates, and their islands in the warehouse flavour and in the CRM flavour.
WITH dated AS (
    SELECT *, CASE WHEN feed = 'legacy' THEN 'legacy' ELSE snapshot_date::VARCHAR END AS batch,
           CASE graduated WHEN 'Y' THEN graduated_on WHEN 'N' THEN began_on END AS begin_date,
           CASE graduated WHEN 'Y' THEN graduated_on WHEN 'N' THEN ended_on END AS end_date
    FROM detail_rows
    WHERE your_unique_identifier IS NOT NULL AND college_code_branch IS NOT NULL
), lagged AS (
    SELECT *, lag(end_date) OVER (
        PARTITION BY batch, your_unique_identifier, college_name
        ORDER BY end_date NULLS LAST, begin_date NULLS LAST, row_id
    ) AS previous_end
    FROM dated
)
SELECT *, (count(CASE WHEN begin_date >= previous_end + 131 THEN 1 END) OVER series)::INTEGER AS island,
       count(CASE WHEN begin_date <= previous_end + 131 THEN 1 END) OVER series AS crm_island
FROM lagged
WINDOW series AS (
    PARTITION BY batch, your_unique_identifier, college_name
    ORDER BY begin_date NULLS LAST, end_date NULLS LAST, row_id
)
