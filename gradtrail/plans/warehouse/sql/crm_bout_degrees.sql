WITH typed AS (
    SELECT *, your_unique_identifier || college_code_branch || crm_island AS bout_id,
           CASE WHEN degree_title IS NULL THEN NULL
                WHEN graduated = 'Y' AND two_year_4_year = '4-year'
                     AND NOT regexp_matches(degree_title, '^(JD|MB|MS|MAST|CERT|ASSO)') THEN 'Bachelors'
                WHEN graduated = 'Y' AND two_year_4_year = '2-year' AND degree_title[:4] <> 'CERT' THEN 'Associates'
                WHEN degree_title[:1] = 'B' THEN 'Bachelors'
                WHEN degree_title[:4] = 'CERT' THEN 'Certificate'
                WHEN degree_title[:4] = 'ASSO' THEN 'Associates'
                WHEN regexp_matches(degree_title, '^(MAST|MB|MS)') THEN 'Masters'
                WHEN degree_title[:2] = 'JD' THEN 'Juris Doctor (Law)' END AS row_type
    FROM spells
    WHERE batch = (SELECT max(snapshot_date)::VARCHAR FROM registry_detail WHERE feed <> 'legacy')
), rolled_up AS (
    SELECT bout_id, max(your_unique_identifier) AS your_unique_identifier,
           max(college_code_branch) AS college_code_branch, max(college_name) AS college_name,
           max(two_year_4_year) AS two_year_4_year, max(public_private) AS public_private,
           min(begin_date) AS start_date, max(end_date) AS end_date, max(snapshot_date) AS verified_date,
           CASE WHEN bool_or(graduated = 'Y') THEN 'Y' WHEN bool_or(graduated = 'N') THEN 'N' END AS graduated,
           first(enrollment_status ORDER BY t.end_date DESC NULLS LAST, row_id DESC) AS enrollment_status,
           max(degree_title) AS degree_title, max(major) AS major, max(row_type) AS degree_type
    FROM typed t
    GROUP BY bout_id
)
SELECT *, CASE WHEN degree_type IS NOT NULL THEN degree_type
               WHEN graduated = 'Y' AND college_name = 'BELTHORIX STATE UNIVERSITY' THEN 'Bachelors'
               WHEN graduated = 'Y' AND college_name = 'QUORVANE COMMUNITY COLLEGE' THEN 'Associates' END AS filled_type
FROM rolled_up
