-- uses: codes, violations
SELECT *,
       CASE WHEN revenue_type = 'RE' AND region_criteria BETWEEN 1 AND 4
            THEN ['SUFFIX', 'RATIO', 'ACCOUNT', 'NATIONAL'][region_criteria]
            WHEN revenue_type = 'RE' AND region_criteria > 5 THEN 'CRITERIA'
            WHEN revenue_type = 'DS' AND region_criteria = 3 THEN 'ACCOUNT_DISCOUNT'
            WHEN revenue_type IN ('DS', 'DG') AND region_criteria = 5 THEN 'PRORATE'
            ELSE 'UNKNOWN' END AS route,
       row_number() OVER (
           PARTITION BY x
           ORDER BY revenue_type DESC NULLS FIRST, region_criteria NULLS LAST, revenue_code_id
       )::INT AS step
FROM codes ANTI JOIN violations USING (x)
