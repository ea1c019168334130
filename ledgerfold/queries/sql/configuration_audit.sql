-- uses: policies, charge_rules, waiting_money
WITH discounts AS (FROM policies WHERE revenue_type IN ('DS', 'DG')),
findings AS (
    SELECT invoicing_co_id, revenue_code_id, 'CONFLICTING_POLICY' AS finding
    FROM (SELECT DISTINCT * FROM rev_criteria) GROUP BY ALL HAVING count(*) > 1
    UNION SELECT invoicing_co_id, revenue_code_id, 'UNKNOWN_CODE'
    FROM policies ANTI JOIN revenuecode USING (revenue_code_id)
    UNION SELECT invoicing_co_id, revenue_code_id, 'NO_RULE'
    FROM discounts ANTI JOIN charge_rules USING (invoicing_co_id, revenue_code_id)
    UNION SELECT invoicing_co_id, revenue_code_id, 'CHARGE_NOT_REVENUE'
    FROM discounts JOIN charge_rules r USING (invoicing_co_id, revenue_code_id)
    WHERE NOT EXISTS (FROM policies p WHERE p.invoicing_co_id = r.invoicing_co_id
                      AND p.revenue_code_id = r.charge_code_id AND p.revenue_type = 'RE')
    UNION SELECT invoicing_co_id, revenue_code_id, 'NO_CRITERIA_REGION'
    FROM policies ANTI JOIN (FROM company_regions WHERE region_id IS NOT NULL)
        USING (invoicing_co_id, region_criteria, revenue_type)
    WHERE revenue_type = 'RE' AND region_criteria > 5)
SELECT findings.*, coalesce(lines, 0) AS line_count, coalesce(money, 0) AS waiting_mny
FROM findings LEFT JOIN waiting_money USING (invoicing_co_id, revenue_code_id)
