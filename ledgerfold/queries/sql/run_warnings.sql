-- uses: worklist, processed, tagged_lines, reconciled, cells_by_turn, turns, offsets, discount_trail
WITH of_books AS (
    SELECT x, outcome AS warning, NULL::BIGINT AS discount_code_id,
           plug_code_id AS revenue_code_id, plug_region AS region_code, diff_mny AS amount_mny
    FROM reconciled WHERE outcome IN ('PLUGGED', 'LOST')
    UNION ALL
    SELECT x, 'SKIPPED', discount_code_id, revenue_code_id, region_code, specified
    FROM cells_by_turn JOIN turns USING (x, turn)
    WHERE revenue_type = 'DS' AND reason IS NULL AND discount_mny IS NULL
      AND list_contains(charges, revenue_code_id)
    UNION ALL
    SELECT x, 'UNCOVERED', discount_code_id, charge_code_id, region_code, sum(discount_mny)::BIGINT
    FROM offsets WHERE NOT covered GROUP BY ALL
    UNION ALL
    SELECT DISTINCT x, 'OVER_DISCOUNT', discount_code_id, charge_code_id, region_code, balance_mny
    FROM discount_trail WHERE balance_mny < 0)
SELECT extraction_seq, new_group AS ext_group_id, invoicing_co_id, bill_type_name, vat_date,
       warning, discount_code_id, revenue_code_id, region_code, amount_mny
FROM worklist JOIN (SELECT x.*, * FROM of_books) USING (invoicing_co_id, bill_type_name, vat_date)
UNION ALL
SELECT extraction_seq, new_group, invoicing_co_id, bill_type_name, vat_date,
       'EMPTY', NULL, NULL, NULL, 0
FROM worklist
SEMI JOIN (FROM processed WHERE status = 'SUCCESS') USING (extraction_seq)
ANTI JOIN (SELECT x.* FROM tagged_lines) USING (invoicing_co_id, bill_type_name, vat_date)
