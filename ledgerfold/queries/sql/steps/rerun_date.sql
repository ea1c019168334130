SELECT 0 AS scope, DATE '2024-12-30' AS run_date
