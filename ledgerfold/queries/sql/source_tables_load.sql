-- Rows and keys are compared as lists of their values in text.
WITH all_rows(table_name, whole, key) AS (
    SELECT 'billdetails', [unpack(columns(*)::VARCHAR)], NULL FROM billdetails
    UNION ALL SELECT 'billsummary', [unpack(columns(*)::VARCHAR)], [1, 2] FROM billsummary
    UNION ALL SELECT 'inv_summary', [unpack(columns(*)::VARCHAR)], [1, 2, 6] FROM inv_summary
    UNION ALL SELECT 'accountattributes', [unpack(columns(*)::VARCHAR)], [1] FROM accountattributes
    UNION ALL SELECT 'invoicingcompany', [unpack(columns(*)::VARCHAR)], [1] FROM invoicingcompany
    UNION ALL SELECT 'revenuecode', [unpack(columns(*)::VARCHAR)], [1] FROM revenuecode
    UNION ALL SELECT 'rev_criteria', [unpack(columns(*)::VARCHAR)], [1, 2] FROM rev_criteria
    UNION ALL SELECT 'company_regions', [unpack(columns(*)::VARCHAR)], NULL FROM company_regions
    UNION ALL SELECT 'region_map', [unpack(columns(*)::VARCHAR)], [1, 2] FROM region_map
    UNION ALL SELECT 'discount_rules', [unpack(columns(*)::VARCHAR)], NULL FROM discount_rules
    UNION ALL SELECT 'config_variables', [unpack(columns(*)::VARCHAR)], [1, 2, 5]
              FROM config_variables
    UNION ALL SELECT 'audit_rev_ext', [unpack(columns(*)::VARCHAR)], [1] FROM audit_rev_ext),
by_key AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT whole) AS variants,
           sum(len(whole) - list_count(whole)) AS missing
    FROM all_rows GROUP BY table_name, coalesce(list_select(whole, key), whole))
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       coalesce(sum(missing), 0)::BIGINT AS null_values,
       count(*) FILTER (copies > 1) AS repeated_keys
FROM unnest(['billdetails', 'billsummary', 'inv_summary', 'accountattributes', 'invoicingcompany',
             'revenuecode', 'rev_criteria', 'company_regions', 'region_map', 'discount_rules',
             'config_variables', 'audit_rev_ext']) AS names(table_name)
LEFT JOIN by_key USING (table_name) GROUP BY table_name
