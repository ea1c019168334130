-- uses: ratio_shares
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id, region_code,
       (floored + if(row_number() OVER (code ORDER BY rest DESC, region_code)
                     <= amount_mny - sum(floored) OVER code, 1, 0))::BIGINT AS orig_revenue_mny
FROM (SELECT *, (numerator % denominator + denominator) % denominator AS rest,
             (numerator - rest) // denominator AS floored
      FROM ratio_shares)
WINDOW code AS (PARTITION BY x, revenue_code_id)
