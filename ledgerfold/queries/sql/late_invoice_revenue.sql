SELECT invoicing_co_id, date_trunc('month', vat_date)::DATE AS vat_month,
       date_trunc('month', load_date)::DATE AS load_month, count(*) AS invoice_count,
       coalesce(sum(money), 0)::BIGINT AS amount_mny,
       max(load_date - vat_date)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(loaded_dtm))::DATE AS load_date FROM inv_summary)
JOIN invoicingcompany USING (invoicing_co_name)
LEFT JOIN (SELECT account_num, bill_seq AS bill_sequence, sum(sum_attr_1_value) AS money
           FROM billdetails WHERE revenue_feed_id = -1 GROUP BY ALL)
    USING (account_num, bill_sequence)
WHERE invoice_type = 'IN' AND vat_date IS NOT NULL GROUP BY ALL
