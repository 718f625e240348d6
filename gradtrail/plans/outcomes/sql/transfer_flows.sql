SELECT a.nces_id AS from_nces_id, b.nces_id AS to_nces_id, count(*) AS moves, count(DISTINCT a.student_id) AS students,
       count(*) FILTER (a.status = 'Graduated') AS with_degree,
       count(*) FILTER (b.status = 'Graduated') AS graduated_there, avg(b.start_date - a.end_date) AS mean_gap_days
FROM statuses_by_gap a
JOIN statuses_by_gap b ON b.gap_days = a.gap_days AND b.student_id = a.student_id AND b.n = a.n + 1
WHERE a.gap_days = 131 AND a.status IN ('Transferred out', 'Graduated') AND a.nces_id <> b.nces_id
GROUP BY ALL
