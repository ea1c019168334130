-- uses: shares
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date,
       discount_code_id, charge_code_id, region_code, discount_mny, cell_created
FROM shares WHERE is_adjustment
