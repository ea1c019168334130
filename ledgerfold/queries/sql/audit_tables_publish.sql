-- uses: processed, worklist, codes, weights, ledger_cells, discount_trail
WITH audit AS (
    SELECT 'audit_revcode' AS audit_table, x, amount_mny AS money FROM codes WHERE has_policy
    UNION ALL SELECT 'audit_ratio', x, region_mny FROM weights
    UNION ALL SELECT 'audit_byregion', x, post_general_mny FROM ledger_cells
    UNION ALL SELECT 'audit_rev_disc', x, discount_mny FROM discount_trail)
SELECT audit_table, extraction_seq, new_group AS ext_group_id, count(*) AS row_count,
       sum(money)::BIGINT AS money_mny
FROM (SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, * FROM audit)
JOIN worklist USING (invoicing_co_id, bill_type_name, vat_date)
GROUP BY audit_table, extraction_seq, new_group
UNION ALL
SELECT 'audit_rev_ext', extraction_seq, ext_group_id, 1, tot_revenue_mny FROM processed
