-- uses: codes
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id, revenue_code_name,
       amount_mny AS orig_revenue_mny, account_count
FROM codes WHERE has_policy IS NULL
