-- uses: routes, code_failures, net_cells, dated_defaults
SELECT x, billed_mny, coalesce(allocated, 0) AS allocated_mny,
       billed_mny - allocated_mny AS diff_mny, plug_code_id, plug_region,
       CASE WHEN diff_mny = 0 THEN 'BALANCED'
            WHEN plug_code_id IS NULL THEN '24'
            WHEN plug_region IS NULL THEN '25'
            WHEN EXISTS (FROM net_cells c WHERE c.x = billed.x
                         AND revenue_code_id = plug_code_id AND region_code = plug_region)
            THEN 'PLUGGED'
            ELSE 'LOST' END AS outcome
FROM (SELECT x, x.scope, invoicing_co_id, sum(amount_mny)::BIGINT AS billed_mny
      FROM routes ANTI JOIN code_failures USING (x) GROUP BY ALL) billed
LEFT JOIN (SELECT x, sum(post_general_mny)::BIGINT AS allocated FROM net_cells GROUP BY x) USING (x)
JOIN dated_defaults USING (scope, invoicing_co_id)
