-- uses: gross_cells
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, * EXCLUDE (x),
       orig_revenue_mny AS post_specified_mny, orig_revenue_mny AS post_general_mny
FROM gross_cells
