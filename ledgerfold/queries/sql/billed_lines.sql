-- uses: tagged_lines
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date,
       account_num, bill_seq, revenue_code_id, amount_mny
FROM tagged_lines
