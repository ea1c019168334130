-- uses: cells_by_turn, turns
SELECT x, discount_code_id, revenue_code_id AS charge_code_id, region_code, revenue_type,
       pool_mny, discount_mny, general AS balance_mny, is_adjustment, cell_created
FROM cells_by_turn JOIN turns USING (x, turn) WHERE discount_mny IS NOT NULL
