-- uses: violations, code_failures, reconciled
FROM violations
UNION ALL FROM code_failures
UNION ALL SELECT x, NULL, outcome FROM reconciled WHERE outcome IN ('24', '25')
