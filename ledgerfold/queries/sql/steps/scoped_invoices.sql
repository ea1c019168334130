-- The documents that a run looks at. Different scopes never mix.
SELECT 0 AS scope, * FROM inv_summary WHERE ext_group_id = 0
