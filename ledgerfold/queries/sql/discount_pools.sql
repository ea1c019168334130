-- uses: shares
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, discount_code_id, revenue_type, pool_mny,
       count(*) AS cell_count, sum(discount_mny)::BIGINT AS discount_mny,
       (-sum(discount_mny))::BIGINT / nullif(pool_mny, 0) AS discount_rate
FROM shares GROUP BY x, discount_code_id, revenue_type, pool_mny
