-- uses: tagged_lines, policies, sales_regions
SELECT invoicing_co_id, account_num,
       CASE WHEN a.account_num IS NULL THEN 'NO_ATTRIBUTES' WHEN region IS NULL THEN 'NO_REGION'
            ELSE 'UNMAPPED' END AS problem,
       region AS account_region, sum(amount_mny)::BIGINT AS amount_mny,
       count(DISTINCT x) AS extraction_count
FROM tagged_lines
JOIN policies USING (invoicing_co_id, revenue_code_id)
LEFT JOIN accountattributes a USING (account_num)
LEFT JOIN sales_regions USING (invoicing_co_id, region)
WHERE region_criteria = 3 AND revenue_type IN ('RE', 'DS') AND sales_region_id IS NULL
GROUP BY ALL
