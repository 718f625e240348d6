SELECT gap_days, status, count(*) AS sessions, count(DISTINCT student_id) AS students,
       sum(end_date - start_date)::BIGINT AS total_days
FROM statuses_by_gap
GROUP BY ALL
