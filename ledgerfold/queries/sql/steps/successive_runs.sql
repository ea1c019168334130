-- uses: run_dates, register_history, extractions, document_cycles
WITH RECURSIVE cycles AS (
    SELECT *, row_number() OVER (ORDER BY run_date) AS n, year(run_date) % 100 AS yy,
           (SELECT count(*) FROM extractions WHERE x.scope = d.scope) AS added,
           (SELECT max(ext_group_id) FROM document_cycles i WHERE i.scope <= d.scope) AS seen_group
    FROM run_dates d),
history AS (
    SELECT 1 AS n, last_year::BIGINT AS last_year, last_number,
           greatest(0, (SELECT max(ext_group_id) FROM audit_rev_ext)) AS last_group
    FROM register_history
    UNION ALL
    SELECT n + 1, if(added = 0, last_year, greatest(last_year, yy)),
           if(added = 0 OR last_year >= yy, last_number, greatest(last_number, 1) - 1) + added,
           if(added = 0, last_group, greatest(last_group, seen_group) + 1)
    FROM history JOIN cycles USING (n))
SELECT scope, run_date, last_year, last_number, greatest(last_group, seen_group) + 1 AS new_group
FROM cycles JOIN history USING (n)
