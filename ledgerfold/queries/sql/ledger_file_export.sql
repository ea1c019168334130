-- uses: ledger_cells, failures
SELECT x.invoicing_co_id,
       concat_ws('|', x.invoicing_co_id, x.bill_type_name, strftime(x.vat_date, '%d/%m/%Y'),
                 revenue_code_id, regexp_replace(region_code, '[|\r\n]', ' ', 'g'),
                 array_to_string(
                     [printf('%s%d.%03d', if(m < 0, '-', ''), abs(m) // 1000, abs(m) % 1000)
                      FOR m IN [orig_revenue_mny, post_specified_mny, post_general_mny]], '|'))
           AS export_line
FROM ledger_cells ANTI JOIN failures USING (x)
