-- uses: codes
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id, revenue_code_name,
       amount_mny AS orig_revenue_mny, has_policy IS NOT NULL AS has_policy,
       derive_ratio_use, region_criteria, revenue_type
FROM codes
