SELECT 0 AS scope, DATE '2025-01-06' AS run_date
