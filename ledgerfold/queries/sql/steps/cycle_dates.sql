SELECT scope, scope AS run_date
FROM (VALUES (DATE '2024-07-01'), (DATE '2024-10-01'), (DATE '2025-01-06')) AS cycles(scope)
