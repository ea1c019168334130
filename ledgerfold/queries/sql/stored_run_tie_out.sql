-- uses: processed, runs, scoped_invoices=invoices_by_cycle, run_dates=cycle_dates
-- uses: runs=successive_runs
SELECT new_group AS ext_group_id, run_date, invoicing_co_id,
       date_trunc('month', vat_date)::DATE AS vat_month,
       sum(billed)::BIGINT AS billed_mny,
       sum(if(status = 'FAILED', billed, 0))::BIGINT AS failed_mny,
       sum(if(status = 'SUCCESS', billed - allocated, 0))::BIGINT AS lost_mny,
       sum(if(status = 'SUCCESS', (copies - 1) * allocated, 0))::BIGINT AS doubled_mny,
       sum(if(status = 'SUCCESS', copies * allocated, 0))::BIGINT AS booked_mny
FROM (SELECT extraction_dat AS run_date, invoicing_co_id, bill_type_name, vat_date, status,
             tot_revenue_mny AS billed, allocated_mny AS allocated, count(*) AS copies
      FROM processed GROUP BY ALL)
JOIN runs USING (run_date)
GROUP BY ALL
