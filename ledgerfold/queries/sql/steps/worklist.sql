-- uses: extractions, runs
SELECT scope, run_date, new_group,
       strftime(run_date, '%y-') || printf('%07d', CASE
           WHEN last_year >= year(run_date) % 100 THEN last_number + k
           WHEN k = 1 THEN 1
           ELSE greatest(last_number, 1) + k - 1 END) AS extraction_seq,
       new_group AS ext_group_id, x.invoicing_co_id, x.bill_type_name, x.vat_date,
       invoice_count, false AS leftover
FROM (SELECT x.scope, *, row_number() OVER (
          PARTITION BY x.scope
          ORDER BY x.invoicing_co_id, x.bill_type_name, x.vat_date NULLS LAST) AS k
      FROM extractions)
JOIN runs USING (scope)
UNION ALL
SELECT scope, run_date, new_group, extraction_seq, ext_group_id,
       invoicing_co_id, bill_type_name, vat_date, NULL, true
FROM audit_rev_ext, runs
WHERE extraction_dat IS NULL AND scope = (SELECT min(x.scope) FROM extractions)
