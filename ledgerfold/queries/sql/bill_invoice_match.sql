FROM (SELECT account_num, bill_seq, coalesce(l.n, 0) AS line_count, coalesce(b.n, 0) AS bill_rows,
             coalesce(i.n, 0) AS invoice_rows, coalesce(money, 0)::BIGINT AS amount_mny
      FROM (SELECT account_num, bill_seq, count(*) AS n, sum(sum_attr_1_value) AS money
            FROM billdetails GROUP BY ALL) l
      FULL JOIN (SELECT account_num, bill_seq, count(*) AS n FROM billsummary GROUP BY ALL) b
          USING (account_num, bill_seq)
      FULL JOIN (SELECT account_num, bill_sequence AS bill_seq, count(*) AS n FROM inv_summary
                 WHERE invoice_type = 'IN' AND bill_sequence IS NOT NULL GROUP BY ALL) i
          USING (account_num, bill_seq))
WHERE NOT (line_count > 0 AND bill_rows = 1 AND invoice_rows = 1)
