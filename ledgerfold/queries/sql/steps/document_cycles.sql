-- The scope is the date of the first run that sees the document.
SELECT CASE WHEN loaded_dtm < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN DATE '2024-07-01'
            WHEN loaded_dtm < TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN DATE '2024-10-01'
            ELSE DATE '2025-01-06' END AS scope, *
FROM inv_summary
