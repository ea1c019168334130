-- uses: ratio_shares
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, revenue_code_id, amount_mny,
       sum(booked_mny)::BIGINT AS booked_mny, sum(exact)::BIGINT AS exact_mny,
       count(*) FILTER (booked_mny != exact) AS differing_cells
FROM (SELECT *, numerator - 4 * denominator AS n, 10 * denominator AS d,
             10 * (n // d + if(n % d > 0, 1, 0)) AS exact
      FROM ratio_shares)
GROUP BY ALL
