WITH gaps AS (
    SELECT account_num, bill_seq + 1 AS first_missing,
           lead(bill_seq) OVER (PARTITION BY account_num ORDER BY bill_seq) - 1 AS last_missing
    FROM (SELECT DISTINCT account_num, bill_seq FROM billsummary)
    QUALIFY last_missing >= first_missing)
SELECT g.account_num, first_missing, last_missing, count(bill_seq) AS stranded_lines,
       coalesce(sum(sum_attr_1_value), 0)::BIGINT AS stranded_mny
FROM gaps g LEFT JOIN billdetails d
  ON d.account_num = g.account_num AND bill_seq BETWEEN first_missing AND last_missing
GROUP BY ALL
