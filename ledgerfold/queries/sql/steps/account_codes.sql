-- uses: routes, code_regions, charge_rules
SELECT x, revenue_code_id, route, charge_code_id,
       CASE WHEN unmapped IS NULL THEN if(route = 'ACCOUNT', '17', '19')
            WHEN unmapped THEN if(route = 'ACCOUNT', '18', '20')
            WHEN route = 'ACCOUNT_DISCOUNT' AND charge_code_id IS NULL THEN '21' END AS reason
FROM routes
LEFT JOIN (SELECT x, revenue_code_id, bool_or(sales_region_id IS NULL) AS unmapped
           FROM code_regions GROUP BY ALL) USING (x, revenue_code_id)
LEFT JOIN (SELECT invoicing_co_id, revenue_code_id, min(charge_code_id) AS charge_code_id
           FROM charge_rules GROUP BY ALL) USING (invoicing_co_id, revenue_code_id)
WHERE route IN ('ACCOUNT', 'ACCOUNT_DISCOUNT')
