-- Each college's sorted values, of which the quantiles of the breaks between terms are estimated.
SELECT college_code_branch, list(begin_date - previous_end ORDER BY begin_date - previous_end) AS days
FROM spell_islands
WHERE batch <> 'legacy' AND begin_date > previous_end
GROUP BY college_code_branch
