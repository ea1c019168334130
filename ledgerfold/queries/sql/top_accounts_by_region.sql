-- uses: account_revenue, sales_regions, scoped_invoices=all_invoices
SELECT invoicing_co_id, sales_region_id,
       row_number() OVER (area ORDER BY revenue_mny DESC, account_num)::INT AS place,
       account_num, revenue_mny, sum(revenue_mny) OVER area::BIGINT AS region_mny
FROM account_revenue
LEFT JOIN accountattributes USING (account_num)
LEFT JOIN sales_regions USING (invoicing_co_id, region)
WINDOW area AS (PARTITION BY invoicing_co_id, sales_region_id)
QUALIFY place <= 10
