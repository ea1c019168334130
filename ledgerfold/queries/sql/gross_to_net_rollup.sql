-- uses: ledger_cells, failures
SELECT bit_count(grouping(invoicing_co_id, vat_month, region_code))::INT AS rollup_level,
       invoicing_co_id, vat_month, region_code,
       sum(orig_revenue_mny)::BIGINT AS gross_mny,
       sum(post_specified_mny - orig_revenue_mny)::BIGINT AS specific_mny,
       sum(post_general_mny - post_specified_mny)::BIGINT AS general_mny,
       sum(post_general_mny)::BIGINT AS net_mny
FROM (SELECT x.invoicing_co_id, date_trunc('month', x.vat_date)::DATE AS vat_month, *
      FROM ledger_cells ANTI JOIN failures USING (x))
GROUP BY ROLLUP (invoicing_co_id, vat_month, region_code) HAVING count(*) > 0
