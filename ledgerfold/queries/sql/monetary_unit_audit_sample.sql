WITH bills AS (
    SELECT *, (sum(amount_mny) OVER (ORDER BY account_num, bill_seq) - amount_mny)::BIGINT
                  AS start_mny
    FROM (SELECT account_num, bill_seq, sum(sum_attr_1_value)::BIGINT AS amount_mny
          FROM billdetails WHERE revenue_feed_id = -1 GROUP BY ALL HAVING amount_mny > 0)),
points AS (
    SELECT ((2 * k - 1) * (SELECT sum(amount_mny) FROM bills) // 2000)::BIGINT AS point
    FROM generate_series(1, 1000) AS numbers(k))
SELECT account_num, bill_seq, amount_mny, start_mny, count(*) AS hits
FROM bills JOIN points ON start_mny <= point AND point < start_mny + amount_mny GROUP BY ALL
