-- uses: charge_rules, waiting_money
WITH RECURSIVE links AS (
    SELECT invoicing_co_id, revenue_code_id AS reached, charge_code_id AS next FROM charge_rules
    UNION SELECT invoicing_co_id, charge_code_id, revenue_code_id FROM charge_rules),
reach AS (
    SELECT invoicing_co_id, reached AS revenue_code_id, reached FROM links
    UNION
    SELECT invoicing_co_id, revenue_code_id, next
    FROM reach JOIN links USING (invoicing_co_id, reached))
SELECT invoicing_co_id, revenue_code_id, family_id, family_size, coalesce(money, 0) AS code_mny,
       sum(coalesce(money, 0)) OVER (PARTITION BY invoicing_co_id, family_id)::BIGINT AS family_mny
FROM (SELECT invoicing_co_id, revenue_code_id, min(reached) AS family_id,
             count(DISTINCT reached) AS family_size
      FROM reach GROUP BY ALL)
LEFT JOIN waiting_money USING (invoicing_co_id, revenue_code_id)
