-- uses: discount_trail
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, * EXCLUDE (x, balance_mny)
FROM discount_trail
