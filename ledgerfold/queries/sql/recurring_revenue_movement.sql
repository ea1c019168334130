-- uses: tagged_lines, scoped_invoices=all_invoices
WITH monthly AS (
    SELECT invoicing_co_id, account_num, date_trunc('month', x.vat_date)::DATE AS vat_month,
           sum(amount_mny) AS present
    FROM tagged_lines WHERE x.bill_type_name = 'PERIODIC' GROUP BY ALL),
calendar AS (
    SELECT invoicing_co_id,
           unnest(generate_series(min(vat_month), max(vat_month), INTERVAL 1 MONTH))::DATE
               AS vat_month
    FROM monthly GROUP BY invoicing_co_id),
paired AS (
    FROM monthly
    FULL JOIN (SELECT invoicing_co_id, account_num, present AS past,
                      (vat_month + INTERVAL 1 MONTH)::DATE AS vat_month
               FROM monthly) USING (invoicing_co_id, account_num, vat_month))
SELECT invoicing_co_id, vat_month,
       coalesce(sum(past), 0)::BIGINT AS opening_mny,
       coalesce(sum(present) FILTER (past IS NULL), 0)::BIGINT AS gained_mny,
       coalesce(-sum(past) FILTER (present IS NULL), 0)::BIGINT AS lost_mny,
       coalesce(sum(present - past) FILTER (present > past), 0)::BIGINT AS up_mny,
       coalesce(sum(present - past) FILTER (present < past), 0)::BIGINT AS down_mny,
       coalesce(sum(present), 0)::BIGINT AS closing_mny
FROM calendar LEFT JOIN paired USING (invoicing_co_id, vat_month) GROUP BY ALL
