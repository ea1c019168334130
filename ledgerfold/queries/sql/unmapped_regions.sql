-- uses: tagged_lines, policies, sales_regions
SELECT invoicing_co_id, region AS account_region, count(DISTINCT account_num) AS account_count,
       count(DISTINCT x) AS extraction_count, sum(amount_mny)::BIGINT AS amount_mny
FROM tagged_lines
JOIN policies USING (invoicing_co_id, revenue_code_id)
JOIN accountattributes USING (account_num)
LEFT JOIN sales_regions USING (invoicing_co_id, region)
WHERE region_criteria = 3 AND revenue_type IN ('RE', 'DS') AND sales_region_id IS NULL
GROUP BY ALL
