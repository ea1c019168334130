-- uses: violations
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date,
       string_agg(revenue_code_id::VARCHAR, ', ' ORDER BY revenue_code_id) AS discount_codes,
       count(*) AS code_count
FROM violations WHERE reason = 'RULES' GROUP BY ALL
