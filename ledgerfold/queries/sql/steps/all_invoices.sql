SELECT 0 AS scope, * FROM inv_summary
