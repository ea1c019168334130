-- uses: gross_cells, routes, tagged_lines, sales_regions, weights
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id, region_code,
       account_num, bill_seq, route, sum(amount_mny)::BIGINT AS bill_mny,
       sum(amount_mny)::DOUBLE * any_value(fraction) AS share_mny
FROM (SELECT x, revenue_code_id, region_code, route,
             if(route = 'RATIO', coalesce(region_mny::DOUBLE / total_mny, 1), 1) AS fraction
      FROM gross_cells JOIN routes USING (x, revenue_code_id)
      LEFT JOIN weights USING (x, region_code))
JOIN (FROM tagged_lines LEFT JOIN accountattributes USING (account_num)
      LEFT JOIN sales_regions USING (invoicing_co_id, region)) USING (x, revenue_code_id)
WHERE route != 'ACCOUNT' OR (is_first_bill_row AND sales_region_id = region_code)
GROUP BY ALL
