-- uses: shares
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, * EXCLUDE (x, is_adjustment, cell_created)
FROM shares
