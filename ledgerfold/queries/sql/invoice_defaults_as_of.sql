-- uses: dated_defaults, run_dates=vat_dates
SELECT c.invoicing_co_id, d.ratio_region, d.plug_code_id, d.plug_region, count(*) AS invoice_count,
       min(vat_date) AS first_vat_date, max(vat_date) AS last_vat_date,
       d.ratio_region IS NOT DISTINCT FROM today.ratio_region
           AND d.plug_code_id IS NOT DISTINCT FROM today.plug_code_id
           AND d.plug_region IS NOT DISTINCT FROM today.plug_region AS is_current
FROM inv_summary
JOIN invoicingcompany c USING (invoicing_co_name)
JOIN dated_defaults d ON d.invoicing_co_id = c.invoicing_co_id AND d.scope = vat_date
JOIN dated_defaults today
  ON today.invoicing_co_id = c.invoicing_co_id AND today.scope = DATE '2025-01-06'
WHERE invoice_type = 'IN' GROUP BY ALL
