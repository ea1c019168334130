-- uses: whole_register, scoped_invoices=last_failed_invoices, run_dates=rerun_date
SELECT * REPLACE (
    if(ext_group_id = (SELECT max(ext_group_id) FROM scoped_invoices) AND EXISTS (FROM processed),
       'INVALID', status) AS status)
FROM whole_register
