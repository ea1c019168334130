-- uses: offsets, shares
SELECT x, discount_code_id, charge_code_id, region_code, revenue_type, discount_mny, balance_mny
FROM shares
UNION ALL
SELECT x, discount_code_id, charge_code_id, region_code, 'DS', discount_mny, balance_mny
FROM offsets
