-- uses: extraction_results, scoped_invoices=claimed_invoices
SELECT scope AS source_group, * EXCLUDE (scope) FROM extraction_results
