-- uses: parsed_lines
WITH bills AS (SELECT (account_num, bill_seq) AS bill, * FROM billsummary),
invoices AS (
    SELECT (account_num, bill_sequence) AS bill, * FROM inv_summary
    WHERE invoice_type = 'IN' AND bill_sequence IS NOT NULL),
named AS (FROM invoices SEMI JOIN invoicingcompany USING (invoicing_co_name)),
dated AS (FROM named WHERE vat_date IS NOT NULL)
SELECT line_month, fate, count(*) AS line_count, sum(amount_mny)::BIGINT AS amount_mny
FROM (SELECT *, CASE
          WHEN revenue_feed_id IS DISTINCT FROM -1 THEN 'OTHER_FEED'
          WHEN revenue_code_id IS NULL THEN 'BAD_CODE'
          WHEN revenue_code_id NOT IN (SELECT revenue_code_id FROM revenuecode) THEN 'UNKNOWN_CODE'
          WHEN own NOT IN (SELECT bill FROM bills) THEN 'NO_BILL'
          WHEN own NOT IN (SELECT bill FROM bills WHERE bill_type_id IN (1, 3, 4, 7))
          THEN 'OTHER_BILL_TYPE'
          WHEN own NOT IN (SELECT bill FROM invoices) THEN 'NO_INVOICE'
          WHEN own NOT IN (SELECT bill FROM named) THEN 'UNKNOWN_COMPANY'
          WHEN own NOT IN (SELECT bill FROM dated) THEN 'NO_VAT_DATE'
          WHEN own NOT IN (SELECT bill FROM dated WHERE ext_group_id = 0) THEN 'NOT_WAITING'
          ELSE 'WAITING' END AS fate
      FROM (SELECT (account_num, bill_seq) AS own, * FROM parsed_lines))
GROUP BY ALL
