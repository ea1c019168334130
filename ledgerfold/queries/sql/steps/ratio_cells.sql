-- uses: ratio_shares, ratio_codes
SELECT x, revenue_code_id, region_code, booked_mny AS orig_revenue_mny, false AS defaulted
FROM ratio_shares
UNION ALL
SELECT x, revenue_code_id, ratio_region, amount_mny, true
FROM ratio_codes WHERE total_mny IS NULL AND reason IS NULL
