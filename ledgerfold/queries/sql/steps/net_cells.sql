-- uses: cells_by_turn
SELECT x, revenue_code_id, region_code, orig_revenue_mny,
       specified AS post_specified_mny, general AS post_general_mny
FROM cells_by_turn WHERE revenue_code_id IS NOT NULL
QUALIFY turn = max(turn) OVER (PARTITION BY x)
