-- uses: routes, weights, dated_defaults
SELECT x, revenue_code_id, amount_mny, total_mny, ratio_region,
       CASE WHEN total_mny = 0 THEN '16'
            WHEN total_mny IS NULL AND ratio_region IS NULL THEN '15' END AS reason
FROM (SELECT x.scope, * FROM routes WHERE route = 'RATIO')
LEFT JOIN (SELECT DISTINCT x, total_mny FROM weights) USING (x)
JOIN dated_defaults USING (scope, invoicing_co_id)
