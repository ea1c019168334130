SELECT vat_date AS scope, vat_date AS run_date
FROM (SELECT vat_date FROM inv_summary UNION SELECT DATE '2025-01-06')
