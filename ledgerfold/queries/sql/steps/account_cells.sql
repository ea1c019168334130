-- uses: account_codes, code_regions
SELECT x, revenue_code_id, sales_region_id AS region_code,
       sum(revenue_mny)::BIGINT AS orig_revenue_mny
FROM account_codes JOIN code_regions USING (x, revenue_code_id)
WHERE route = 'ACCOUNT' AND reason IS NULL GROUP BY ALL
