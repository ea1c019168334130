-- uses: tagged_lines, scoped_invoices=all_invoices
WITH monthly AS (
    SELECT invoicing_co_id, revenue_code_id, date_trunc('month', x.vat_date)::DATE AS vat_month,
           sum(amount_mny)::BIGINT AS revenue_mny
    FROM tagged_lines GROUP BY ALL)
SELECT monthly.*, coalesce(earlier, 0) AS previous_mny,
       sum(revenue_mny) OVER (PARTITION BY invoicing_co_id, revenue_code_id, year(vat_month)
                              ORDER BY vat_month)::BIGINT AS year_to_date_mny,
       (revenue_mny - earlier) / abs(nullif(earlier, 0)) AS growth
FROM monthly
LEFT JOIN (SELECT invoicing_co_id, revenue_code_id, revenue_mny AS earlier,
                  (vat_month + INTERVAL 1 MONTH)::DATE AS vat_month
           FROM monthly) USING (invoicing_co_id, revenue_code_id, vat_month)
