-- Each bout with the latest parent at or before it (family) and its distance from that parent (generation).
WITH lagged AS (
    SELECT *, row_number() OVER series AS n, lag(start_date) OVER series AS previous_start,
           lag(end_date) OVER series AS previous_end
    FROM bout_rollup
    WINDOW series AS (PARTITION BY batch, your_unique_identifier, college_name ORDER BY start_date NULLS LAST, bout_id)
), placed AS (
    SELECT *, max(CASE WHEN (previous_start IS NULL AND previous_end IS NULL)
                            OR previous_end < start_date OR previous_end > end_date THEN n END)
              OVER (PARTITION BY batch, your_unique_identifier, college_name ORDER BY n) AS family
    FROM lagged
)
SELECT *, n - family AS generation FROM placed
