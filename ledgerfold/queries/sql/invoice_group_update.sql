-- uses: worklist
SELECT * REPLACE (
    CASE WHEN ext_group_id = 0 AND invoice_type != 'IN' THEN -1
         WHEN ext_group_id = 0 AND invoice_type = 'IN'
         THEN (SELECT coalesce(max(new_group), 0) FROM worklist)
         ELSE ext_group_id END AS ext_group_id)
FROM inv_summary
