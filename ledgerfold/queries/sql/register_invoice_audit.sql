-- uses: extractions, scoped_invoices=claimed_invoices
SELECT coalesce(x.scope, r.ext_group_id) AS ext_group_id,
       coalesce(x.invoicing_co_id, r.invoicing_co_id) AS invoicing_co_id,
       coalesce(x.bill_type_name, r.bill_type_name) AS bill_type_name,
       coalesce(x.vat_date, r.vat_date) AS vat_date,
       invoice_count, coalesce(entries, 0) AS register_rows,
       CASE WHEN invoice_count IS NULL THEN 'NO_INVOICES' WHEN entries IS NULL THEN 'UNREGISTERED'
            WHEN NOT booked THEN 'NOT_BOOKED' ELSE 'OK' END AS finding
FROM extractions
FULL JOIN (SELECT ext_group_id, invoicing_co_id, bill_type_name, vat_date, count(*) AS entries,
                  bool_or(status = 'SUCCESS') AS booked
           FROM audit_rev_ext GROUP BY ALL) r
  ON x.scope = r.ext_group_id AND x.invoicing_co_id = r.invoicing_co_id
 AND x.bill_type_name = r.bill_type_name AND x.vat_date IS NOT DISTINCT FROM r.vat_date
