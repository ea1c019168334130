-- uses: routes
SELECT x, revenue_code_id, route,
       CASE route
           WHEN 'SUFFIX' THEN right(revenue_code_name, 2)
           WHEN 'NATIONAL' THEN '00'
           ELSE (SELECT coalesce(min(region_id), '0') FROM company_regions r
                 WHERE r.invoicing_co_id = c.invoicing_co_id
                   AND r.region_criteria = c.region_criteria AND r.revenue_type = 'RE')
       END AS region_code,
       amount_mny AS orig_revenue_mny
FROM routes c WHERE route IN ('SUFFIX', 'NATIONAL', 'CRITERIA')
