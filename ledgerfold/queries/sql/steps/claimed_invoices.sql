SELECT ext_group_id AS scope, * FROM inv_summary WHERE ext_group_id > 0
