WITH rates AS (
    SELECT nces_id, is_aah, round(last(grad_rate ORDER BY account_id), 6) AS rate
    FROM college_rates JOIN crm_accounts USING (account_id) GROUP BY ALL
), admitted AS (
    SELECT DISTINCT r.*, nces_id
    FROM report_contacts r JOIN crm_contacts USING (contact_id)
    JOIN admission_results ON student_id = network_student_id
    WHERE student_id <> '' AND nces_id <> '' AND regexp_full_match(y, '0*1(\.0*)?')
), choices AS (
    SELECT contact_id, hs_class, high_school, is_aah, max(rate) AS best_rate,
           list(nces_id ORDER BY rate DESC NULLS LAST, nces_id) AS ranked
    FROM admitted LEFT JOIN rates USING (nces_id, is_aah) GROUP BY ALL
)
SELECT contact_id, hs_class, high_school, len(ranked) AS offers, ranked[1] AS best_nces_id, best_rate,
       nces_id AS first_nces_id, rate AS first_rate,
       CASE WHEN account_id IS NULL THEN 'not enrolled' WHEN nces_id IS NULL THEN 'unknown college'
            WHEN list_contains(ranked, nces_id) THEN 'took offer' ELSE 'elsewhere' END AS outcome,
       rate < best_rate AS undermatched
FROM choices JOIN term_status USING (contact_id) JOIN student_term_rates USING (contact_id)
LEFT JOIN rates USING (nces_id, is_aah)
WHERE check_no = 0 AND semester = 1
