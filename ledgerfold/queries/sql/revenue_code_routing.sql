-- uses: routes
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date,
       revenue_code_id, route, step, amount_mny AS orig_revenue_mny
FROM routes
