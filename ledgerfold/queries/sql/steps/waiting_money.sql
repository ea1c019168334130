-- uses: tagged_lines
SELECT invoicing_co_id, revenue_code_id, count(*) AS lines, sum(amount_mny)::BIGINT AS money
FROM tagged_lines GROUP BY ALL
