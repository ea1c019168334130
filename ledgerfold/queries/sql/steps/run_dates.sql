-- uses: scoped_invoices
SELECT DISTINCT scope, DATE '2025-01-06' AS run_date FROM scoped_invoices
