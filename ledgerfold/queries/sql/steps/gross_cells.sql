-- uses: whole_cells, ratio_cells, account_cells
SELECT x, revenue_code_id, region_code, orig_revenue_mny FROM whole_cells
UNION ALL SELECT x, revenue_code_id, region_code, orig_revenue_mny FROM ratio_cells
UNION ALL SELECT x, revenue_code_id, region_code, orig_revenue_mny FROM account_cells
