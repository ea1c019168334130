-- uses: processed, scoped_invoices=invoices_by_cycle, run_dates=cycle_dates, runs=successive_runs
FROM processed
