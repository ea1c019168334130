-- The accounts that get a termination risk, and whether they did end.
SELECT account_num,
       count(*) FILTER (bill_type_id = 4 AND bill_dtm < TIMESTAMPTZ '2025-01-01 00:00:00+00') > 0
           AS terminated
FROM (SELECT *, bill_dtm < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS is_known FROM billsummary)
GROUP BY account_num
HAVING count(*) FILTER (is_known AND bill_type_id = 1) > 0
   AND count(*) FILTER (is_known AND bill_type_id IN (4, 7)) = 0
