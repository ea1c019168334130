-- uses: tagged_lines, policies, charge_rules
WITH billed AS (
    SELECT x, l.invoicing_co_id, revenue_code_id,
           count(DISTINCT region) FILTER (sales_region_id IS NOT NULL) AS mapped_regions
    FROM tagged_lines l
    LEFT JOIN accountattributes USING (account_num)
    LEFT JOIN region_map m ON m.invoicing_co_id = l.invoicing_co_id AND m.region_code = region
    GROUP BY ALL),
reach AS (
    SELECT x, coalesce(discounts, 0) AS discounts,
           greatest(CASE region_criteria WHEN 2 THEN regions WHEN 3 THEN mapped_regions END, 1)
               AS postings
    FROM billed
    LEFT JOIN policies USING (invoicing_co_id, revenue_code_id)
    LEFT JOIN (SELECT invoicing_co_id, charge_code_id AS revenue_code_id, count(*) AS discounts
               FROM charge_rules GROUP BY 1, 2) USING (invoicing_co_id, revenue_code_id)
    LEFT JOIN (SELECT invoicing_co_id, count(DISTINCT region_id) AS regions
               FROM company_regions WHERE region_criteria IS NULL GROUP BY 1)
        USING (invoicing_co_id))
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, code_count, most_postings, most_shares,
       code_count + most_postings + most_shares + 1 AS most_entries,
       most_entries > 250000 AS is_paged
FROM (SELECT x, count(*) AS code_count, sum(postings)::BIGINT AS most_postings,
             sum(postings * discounts)::BIGINT AS most_shares
      FROM reach GROUP BY x)
