-- uses: reconciled, routes, ratio_cells, account_cells, offsets, turns, shares
WITH causes AS (
    SELECT x, if(route = 'RATIO', 'ratio', 'account') AS cause, amount_mny AS money
    FROM routes WHERE route IN ('RATIO', 'ACCOUNT', 'ACCOUNT_DISCOUNT')
    UNION ALL SELECT x, 'ratio', -orig_revenue_mny FROM ratio_cells
    UNION ALL SELECT x, 'account', -orig_revenue_mny FROM account_cells
    UNION ALL SELECT x, 'account', -discount_mny FROM offsets
    UNION ALL SELECT x, 'uncovered', discount_mny FROM offsets WHERE NOT covered
    UNION ALL SELECT x, if(is_adjustment, 'adjustment', 'proration'), amount_mny FROM turns
    UNION ALL SELECT x, if(is_adjustment, 'adjustment', 'proration'), -discount_mny FROM shares)
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, diff_mny,
       sum(if(cause = 'ratio', money, 0))::BIGINT AS ratio_mny,
       sum(if(cause = 'account', money, 0))::BIGINT AS account_mny,
       sum(if(cause = 'uncovered', money, 0))::BIGINT AS uncovered_mny,
       sum(if(cause = 'adjustment', money, 0))::BIGINT AS adjustment_mny,
       sum(if(cause = 'proration', money, 0))::BIGINT AS proration_mny
FROM reconciled LEFT JOIN causes USING (x) GROUP BY ALL
