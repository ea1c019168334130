-- Each run's group, and how far the numbering had come before it.
-- uses: run_dates, register_history
SELECT *, 1 + greatest(0, (SELECT max(ext_group_id) FROM inv_summary),
                       (SELECT max(ext_group_id) FROM audit_rev_ext)) AS new_group
FROM run_dates, register_history
