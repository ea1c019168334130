-- uses: worklist, extraction_results
SELECT extraction_seq, ext_group_id, invoicing_co_id, bill_type_name, vat_date,
       run_date AS extraction_dat,
       if(invoicing_co_name IS NULL, 'FAILED', coalesce(status, 'SUCCESS')) AS status,
       coalesce(tot_revenue_mny, 0) AS tot_revenue_mny, coalesce(cell_count, 0) AS cell_count,
       coalesce(allocated_mny, 0) AS allocated_mny
FROM worklist
LEFT JOIN extraction_results USING (scope, invoicing_co_id, bill_type_name, vat_date)
LEFT JOIN invoicingcompany USING (invoicing_co_id)
