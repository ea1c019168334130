-- One row per invoice row and bill row. x is the extraction; all later steps join on it.
-- uses: scoped_invoices, bill_classes
SELECT struct_pack(scope, invoicing_co_id, bill_type_name, vat_date) AS x,
       invoicing_co_id, account_num, bill_seq, loaded_dtm,
       row_number() OVER (PARTITION BY invoice_row, invoicing_co_id, bill_type_name) = 1
           AS is_first_bill_row
FROM (SELECT row_number() OVER () AS invoice_row, bill_sequence AS bill_seq, *
      FROM scoped_invoices WHERE invoice_type = 'IN')
JOIN billsummary USING (account_num, bill_seq)
JOIN bill_classes USING (scope, bill_type_id)
JOIN invoicingcompany USING (invoicing_co_name)
