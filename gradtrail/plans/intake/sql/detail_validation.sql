WITH lines AS (
    SELECT feed, snapshot_date, count(*) AS different
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM detail_rows)
    GROUP BY ALL
)
SELECT feed, snapshot_date, count(*) AS row_count,
       count(*) FILTER (record_found_y_n = 'N') AS not_found,
       count(*) FILTER (your_unique_identifier IS NULL) AS no_identifier,
       count(*) FILTER (coalesce(graduated, '') NOT IN ('Y', 'N')
                        OR coalesce(record_found_y_n, '') NOT IN ('Y', 'N')) AS bad_flag,
       count(*) FILTER (NOT regexp_full_match(college_code_branch, '[0-9]+-[0-9]+')) AS bad_code,
       count(*) FILTER ((enrollment_begin IS NOT NULL AND began_on IS NULL)
                        OR (enrollment_end IS NOT NULL AND ended_on IS NULL)
                        OR (graduation_date IS NOT NULL AND graduated_on IS NULL)
                        OR (high_school_grad_date IS NOT NULL AND left_school_on IS NULL)) AS bad_date,
       count(*) FILTER (ended_on < began_on) AS reversed_dates,
       count(*) FILTER (graduated = 'Y' AND graduated_on IS NULL) AS undated_award,
       count(*) - any_value(different) AS repeated
FROM detail_rows JOIN lines USING (feed, snapshot_date)
GROUP BY feed, snapshot_date
