-- uses: offsets
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, * EXCLUDE (x) FROM offsets
