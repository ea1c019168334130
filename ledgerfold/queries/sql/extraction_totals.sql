-- uses: extractions, tagged_lines
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, invoice_count,
       count(line_row) AS line_count, count(DISTINCT revenue_code_id) AS code_count,
       coalesce(sum(amount_mny), 0)::BIGINT AS tot_revenue_mny, count(line_row) = 0 AS is_empty
FROM extractions LEFT JOIN tagged_lines USING (x) GROUP BY ALL
