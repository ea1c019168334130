-- uses: routes, ratio_codes, account_codes, cells_by_turn, turns
FROM (SELECT x, revenue_code_id, 'ROUTE' AS reason FROM routes WHERE route = 'UNKNOWN'
      UNION ALL SELECT x, revenue_code_id, reason FROM ratio_codes
      UNION ALL SELECT x, revenue_code_id, reason FROM account_codes
      UNION ALL SELECT x, discount_code_id, reason FROM cells_by_turn JOIN turns USING (x, turn)
                WHERE revenue_code_id IS NULL)
WHERE reason IS NOT NULL
