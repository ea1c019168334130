SELECT 0 AS scope, * FROM inv_summary
WHERE ext_group_id = (SELECT max(ext_group_id) FROM audit_rev_ext WHERE status = 'FAILED')
