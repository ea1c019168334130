-- uses: net_cells, reconciled
SELECT x, revenue_code_id, region_code,
       orig_revenue_mny + coalesce(diff_mny, 0) AS orig_revenue_mny,
       post_specified_mny + coalesce(diff_mny, 0) AS post_specified_mny,
       post_general_mny + coalesce(diff_mny, 0) AS post_general_mny
FROM net_cells
LEFT JOIN (SELECT x, plug_code_id AS revenue_code_id, plug_region AS region_code, diff_mny
           FROM reconciled WHERE outcome = 'PLUGGED') USING (x, revenue_code_id, region_code)
