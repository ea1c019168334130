-- uses: discount_trail
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, discount_code_id, charge_code_id,
       region_code, sum(discount_mny)::BIGINT AS discount_mny, balance_mny
FROM discount_trail WHERE balance_mny < 0 GROUP BY ALL
