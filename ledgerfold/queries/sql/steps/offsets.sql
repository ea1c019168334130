-- uses: account_codes, code_regions, gross_cells
SELECT d.*, orig_revenue_mny IS NOT NULL AS covered,
       (orig_revenue_mny
        + sum(discount_mny) OVER (PARTITION BY d.x, charge_code_id, d.region_code))::BIGINT
           AS balance_mny
FROM (SELECT x, revenue_code_id AS discount_code_id, account_region, charge_code_id,
             sales_region_id AS region_code, revenue_mny AS discount_mny
      FROM account_codes JOIN code_regions USING (x, revenue_code_id)
      WHERE route = 'ACCOUNT_DISCOUNT' AND reason IS NULL) d
LEFT JOIN gross_cells c
  ON c.x = d.x AND c.revenue_code_id = charge_code_id AND c.region_code = d.region_code
