-- uses: tagged_lines, sales_regions
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id,
       sales_region_id AS region_code, sum(amount_mny)::BIGINT AS orig_revenue_mny,
       count(*) AS line_count,
       count(DISTINCT date_trunc('quarter', make_timestamp(epoch_us(loaded_dtm)))) AS deliveries
FROM tagged_lines
JOIN accountattributes USING (account_num)
JOIN sales_regions USING (invoicing_co_id, region)
WHERE sales_region_id IS NOT NULL GROUP BY ALL
