SELECT DATE '2024-07-01' AS scope, DATE '2025-01-13' AS run_date
