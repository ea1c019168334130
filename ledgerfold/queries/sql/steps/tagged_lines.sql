-- uses: parsed_lines, invoice_matches
SELECT invoice_matches.*, line_row, revenue_code_id, revenue_code_name, amount_mny
FROM parsed_lines
JOIN revenuecode USING (revenue_code_id)
JOIN invoice_matches USING (account_num, bill_seq)
WHERE revenue_feed_id = -1 AND x.vat_date IS NOT NULL
