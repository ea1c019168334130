-- The revenue lines of the invoiced bills, whatever their code; reason is null for a usable one.
-- uses: parsed_lines, invoice_matches
SELECT x, account_num, bill_seq, group_attr_1, amount_mny,
       CASE WHEN coalesce(trim(group_attr_1, ' '), '') = '' THEN 'NO_CODE'
            WHEN revenue_code_id IS NULL THEN 'BAD_CODE'
            WHEN revenue_code_name IS NULL THEN 'UNKNOWN_CODE' END AS reason
FROM parsed_lines
LEFT JOIN revenuecode USING (revenue_code_id)
JOIN invoice_matches USING (account_num, bill_seq)
WHERE revenue_feed_id = -1 AND x.vat_date IS NOT NULL
