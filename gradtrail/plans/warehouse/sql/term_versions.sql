-- The term table twice: from all snapshots (with_newest), and from all but the newest direct one.
WITH rolled_up AS (
    SELECT with_newest, student_id, term, academic_year, min(p.start_date) AS start_date, max(p.end_date) AS end_date,
           max(verified_date) AS as_of, max(college_name) AS college_name, max(college_code_branch) AS college_code,
           max(two_year_4_year) AS college_type, max(public_private) AS public_private,
           max(degree_title) AS degree_title, max(major) AS major, max(status) AS status
    FROM (SELECT *, unnest([true, false]) AS with_newest FROM term_pieces) p
    JOIN bouts_with_status USING (batch, bout_id)
    WHERE with_newest
       OR batch IS DISTINCT FROM (SELECT max(snapshot_date)::VARCHAR FROM registry_detail WHERE feed <> 'legacy')
    GROUP BY with_newest, student_id, term, academic_year
)
SELECT * REPLACE (
    CASE WHEN status IN ('Graduated', 'Transferred Within 131 days', 'Transferred After 131 days')
          AND row_number() OVER (PARTITION BY with_newest, student_id, college_name
                                 ORDER BY start_date DESC, term DESC) > 1
         THEN 'Enrolled (No Detail)' ELSE status END AS status
)
FROM rolled_up
