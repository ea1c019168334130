-- uses: codes, bad_names, charge_rules
SELECT x, revenue_code_id, '12' AS reason FROM codes WHERE has_policy IS NULL
UNION ALL
SELECT x, revenue_code_id, 'NAME' FROM bad_names
UNION ALL
SELECT x, revenue_code_id, 'RULES'
FROM codes JOIN charge_rules USING (invoicing_co_id, revenue_code_id)
WHERE region_criteria = 3 AND revenue_type = 'DS'
GROUP BY x, revenue_code_id HAVING sum(copies) > 1
