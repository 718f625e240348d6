WITH converted AS (
    SELECT *, trim(act, ' ') AS a, trim(gpa, ' ') AS g,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]{1,9}') THEN a::INTEGER END AS act_value,
           CASE WHEN regexp_full_match(g, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN g::DOUBLE END AS gpa_value,
           CASE WHEN regexp_full_match(g, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%') THEN g[:-2]::DOUBLE / 100 END AS gpa_share
    FROM admission_results
)
SELECT result_id, act_value, CASE WHEN act_value IS NULL AND act <> '' THEN act END AS act_kept, gpa_value, gpa_share,
       CASE WHEN gpa_value IS NULL AND gpa_share IS NULL AND gpa <> '' THEN gpa END AS gpa_kept
FROM converted
