-- uses: routes, charge_rules, adjustment_pair
SELECT x, row_number() OVER (PARTITION BY x ORDER BY step) AS turn,
       revenue_code_id AS discount_code_id, revenue_type, amount_mny,
       coalesce(charges, []) AS charges, fault, second_code,
       revenue_code_id = first_code AS is_adjustment
FROM routes
LEFT JOIN (SELECT invoicing_co_id, revenue_code_id, list(charge_code_id) AS charges
           FROM charge_rules GROUP BY ALL) USING (invoicing_co_id, revenue_code_id),
     adjustment_pair
WHERE route = 'PRORATE'
