-- uses: failures, codes
SELECT x.invoicing_co_id, revenue_code_id, reason,
       count(*) AS extraction_count, sum(billed)::BIGINT AS held_mny,
       count(*) FILTER (reasons = 1) AS sole_count,
       sum(if(reasons = 1, billed, 0))::BIGINT AS sole_mny, min(x.vat_date) AS first_vat_date
FROM (SELECT *, count(*) OVER (PARTITION BY x) AS reasons FROM failures)
JOIN (SELECT x, sum(amount_mny) AS billed FROM codes GROUP BY x) USING (x)
GROUP BY ALL
