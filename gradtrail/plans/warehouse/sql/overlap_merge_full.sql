WITH sound AS (
    SELECT * FROM bout_rollup WHERE start_date <= end_date
), openings AS (
    SELECT DISTINCT batch, your_unique_identifier, college_name, start_date
    FROM sound b
    WHERE NOT EXISTS (
        SELECT 1 FROM sound a
        WHERE a.batch = b.batch AND a.your_unique_identifier = b.your_unique_identifier
          AND a.college_name IS NOT DISTINCT FROM b.college_name
          AND a.start_date < b.start_date AND a.end_date >= b.start_date
    )
), members AS (
    SELECT *, CASE WHEN start_date <= end_date THEN (
        SELECT max(o.start_date)::VARCHAR FROM openings o
        WHERE o.batch = b.batch AND o.your_unique_identifier = b.your_unique_identifier
          AND o.college_name IS NOT DISTINCT FROM b.college_name AND o.start_date <= b.start_date
    ) ELSE 'alone ' || bout_id END AS chain
    FROM bout_rollup b
)
SELECT batch, max(bout_id) AS bout_id, your_unique_identifier, college_name, min(start_date) AS start_date,
       max(end_date) AS end_date, coalesce(bool_or(graduated = 'Y'), false) AS graduated, count(*) AS bouts
FROM members
GROUP BY batch, your_unique_identifier, college_name, chain
