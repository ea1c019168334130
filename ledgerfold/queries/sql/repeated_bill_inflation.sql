-- uses: tagged_lines
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date,
       sum(amount_mny * times)::BIGINT AS billed_mny, sum(amount_mny)::BIGINT AS single_mny,
       sum(amount_mny * (times - 1))::BIGINT AS inflation_mny,
       count(DISTINCT (account_num, bill_seq)) FILTER (times > 1) AS inflated_bills
FROM (SELECT x, account_num, bill_seq, line_row, amount_mny, count(*) AS times
      FROM tagged_lines GROUP BY ALL)
GROUP BY ALL
