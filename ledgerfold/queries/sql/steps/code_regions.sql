-- uses: tagged_lines, sales_regions
SELECT x, revenue_code_id, region AS account_region, sales_region_id,
       sum(amount_mny)::BIGINT AS revenue_mny
FROM tagged_lines
JOIN accountattributes USING (account_num)
LEFT JOIN sales_regions USING (invoicing_co_id, region)
WHERE is_first_bill_row GROUP BY ALL
