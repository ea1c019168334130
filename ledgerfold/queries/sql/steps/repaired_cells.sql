-- What the rerun of the first cycle books under the mended configuration.
-- uses: rev_criteria, region_map, discount_rules, ledger_cells, failures
-- uses: rev_criteria=mended_rev_criteria, region_map=mended_region_map
-- uses: discount_rules=mended_discount_rules
-- uses: scoped_invoices=first_cycle_invoices, run_dates=repair_date
FROM ledger_cells ANTI JOIN failures USING (x)
