-- uses: tagged_lines, policies
FROM (SELECT x, invoicing_co_id, revenue_code_id, revenue_code_name,
             sum(amount_mny)::BIGINT AS amount_mny, count(*) AS line_count,
             count(DISTINCT account_num) AS account_count
      FROM tagged_lines GROUP BY ALL)
LEFT JOIN policies USING (invoicing_co_id, revenue_code_id)
