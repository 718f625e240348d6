WITH numbers AS (
    SELECT result_id,
           try_cast(regexp_extract(COLUMNS('^(gpa|act|act25|act50|y)$'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)
    FROM admission_results
), variants AS (
    SELECT result_id, unnest(['school', 'act25', 'act50']) AS variant, gpa,
           unnest([act, act - act25, act - act50]) AS act, y::INTEGER AS y
    FROM numbers
    WHERE gpa IS NOT NULL AND y IN (0, 1)
)
SELECT * FROM variants WHERE act IS NOT NULL
