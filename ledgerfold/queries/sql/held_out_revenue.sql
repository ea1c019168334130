-- The revenue forecast without its learned column.
-- uses: parsed_lines
SELECT revenue_code_id, target_month,
       sum(if(line_month = target_month, amount_mny, 0))::BIGINT AS actual_mny,
       sum(if(line_month = target_month - INTERVAL 1 MONTH, amount_mny, 0))::BIGINT AS naive_mny
FROM (SELECT *, max(line_month) OVER () AS target_month
      FROM parsed_lines SEMI JOIN revenuecode USING (revenue_code_id) WHERE revenue_feed_id = -1)
GROUP BY ALL HAVING min(line_month) < target_month
