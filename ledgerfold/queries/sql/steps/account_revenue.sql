-- uses: tagged_lines
SELECT invoicing_co_id, account_num, sum(amount_mny)::BIGINT AS revenue_mny
FROM tagged_lines GROUP BY ALL
