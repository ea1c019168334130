-- uses: extractions, codes, failures, ledger_cells
SELECT x.scope, x.invoicing_co_id, x.bill_type_name, x.vat_date,
       if(failed, 'FAILED', 'SUCCESS') AS status,
       coalesce(billed, 0)::BIGINT AS tot_revenue_mny, coalesce(cells, 0) AS cell_count,
       coalesce(allocated, 0)::BIGINT AS allocated_mny
FROM extractions
LEFT JOIN (SELECT DISTINCT x, true AS failed FROM failures) USING (x)
LEFT JOIN (SELECT x, sum(amount_mny) AS billed FROM codes GROUP BY x) USING (x)
LEFT JOIN (SELECT x, count(*) AS cells, sum(post_general_mny) AS allocated
           FROM ledger_cells GROUP BY x) USING (x)
