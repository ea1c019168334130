-- uses: repaired_cells, processed, runs, ledger_cells
-- uses: scoped_invoices=invoices_by_cycle, run_dates=cycle_dates, runs=successive_runs
WITH movements AS (
    SELECT x, region_code, post_general_mny AS money, extraction_dat AS booked_dat,
           if(ext_group_id = new_group AND scope = DATE '2024-07-01', DATE '2025-01-13', NULL)
               AS reversed_dat
    FROM processed JOIN runs ON run_date = extraction_dat
    JOIN ledger_cells ON x = struct_pack(scope, invoicing_co_id, bill_type_name, vat_date)
    WHERE status = 'SUCCESS'
    UNION ALL
    SELECT x, region_code, post_general_mny, DATE '2025-01-13', NULL FROM repaired_cells),
periods(previous_date, closing_date) AS (
    VALUES (DATE '0001-01-01', DATE '2024-09-30'), (DATE '2024-09-30', DATE '2024-12-31'),
           (DATE '2024-12-31', DATE '2025-03-31')),
moved AS (
    SELECT closing_date, x.invoicing_co_id, date_trunc('month', x.vat_date)::DATE AS vat_month,
           region_code, sum(if(booked_dat > previous_date, money, 0))::BIGINT AS booked_mny,
           sum(if(reversed_dat > previous_date AND reversed_dat <= closing_date, money, 0))::BIGINT
               AS reversed_mny
    FROM movements JOIN periods ON booked_dat <= closing_date
    GROUP BY ALL)
SELECT closing_date, invoicing_co_id, vat_month, region_code,
       closing_mny - booked_mny + reversed_mny AS opening_mny, booked_mny, reversed_mny, closing_mny
FROM (SELECT *, (sum(booked_mny - reversed_mny) OVER (
          PARTITION BY invoicing_co_id, vat_month, region_code ORDER BY closing_date))::BIGINT
          AS closing_mny
      FROM moved)
