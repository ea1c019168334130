-- uses: scoped_invoices
FROM (SELECT DISTINCT scope FROM scoped_invoices),
     (VALUES (1, 'PERIODIC'), (3, 'PERIODIC'), (4, 'TERMINATION'), (7, 'TERMINATION'))
         AS classes(bill_type_id, bill_type_name)
