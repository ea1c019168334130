-- uses: worklist
SELECT extraction_seq, ext_group_id, invoicing_co_id, invoicing_co_name, bill_type_name, vat_date,
       invoice_count, leftover
FROM worklist LEFT JOIN invoicingcompany USING (invoicing_co_id)
