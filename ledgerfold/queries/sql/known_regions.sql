-- The accounts that get a predicted region, and the region that they have.
-- uses: sales_regions
SELECT account_num, invoicing_co_id, sales_region_id AS known_region
FROM (SELECT account_num, min(invoicing_co_id) AS invoicing_co_id
      FROM inv_summary JOIN invoicingcompany USING (invoicing_co_name) GROUP BY ALL)
SEMI JOIN billdetails USING (account_num)
LEFT JOIN accountattributes USING (account_num)
LEFT JOIN sales_regions USING (invoicing_co_id, region)
