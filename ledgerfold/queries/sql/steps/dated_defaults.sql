-- uses: run_dates
WITH in_force AS (
    SELECT scope, name, integer_value,
           if(integer_value < 0, '-', '') || printf('%02d', abs(integer_value)) AS region
    FROM run_dates JOIN config_variables
      ON effective_date <= run_date AND (expired_date IS NULL OR expired_date >= run_date)
    WHERE module = 'REVEXT' AND integer_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY scope, name ORDER BY effective_date DESC, integer_value) = 1)
SELECT d.scope, invoicing_co_id,
       (SELECT region FROM in_force v WHERE v.scope = d.scope
        AND name = if(invoicing_co_id = 2, 'CO2', 'CO3') || '_DEFAULTREGION') AS ratio_region,
       (SELECT integer_value FROM in_force v WHERE v.scope = d.scope
        AND name = prefix || '_INV_DEFAULT REVCODE') AS plug_code_id,
       (SELECT region FROM in_force v WHERE v.scope = d.scope
        AND name = prefix || '_INV_DEFAULT REGION') AS plug_region
FROM run_dates d,
     (SELECT *, if(invoicing_co_id IN (2, 3, 4), 'CO' || invoicing_co_id, NULL) AS prefix
      FROM invoicingcompany)
