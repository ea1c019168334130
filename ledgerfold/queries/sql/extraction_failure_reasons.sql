-- The failure log without its explanations in words.
-- uses: failures
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id, reason FROM failures
