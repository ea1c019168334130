SELECT invoicing_co_id, discount_revenue_code_id AS revenue_code_id,
       charge_revenue_code_id AS charge_code_id, count(*) AS copies
FROM discount_rules WHERE charge_revenue_code_id IS NOT NULL GROUP BY ALL
