-- uses: invoice_matches
SELECT x, count(x.vat_date) AS invoice_count, max(loaded_dtm) AS last_loaded_dtm
FROM invoice_matches GROUP BY x
