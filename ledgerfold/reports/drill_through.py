"""Drill-through from ledger amounts to their source bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import BILL_KEY, BOOK_KEY, CELL_KEY, EXTRACTION_KEY
from ledgerfold.operators import revenue
from ledgerfold.operators.allocation import IS_REVENUE_POSTING
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import materialise_as_parquet

_CELL_FRACTION_SQL = """
    if(route = 'RATIO' AND total_mny IS NOT NULL,
       get(filter(weights, w -> w.region_code <=> region_code), 0).region_mny / total_mny,
       1D)"""


def trace_cells_to_bills(plan: LedgerPlan) -> DataFrame:
    """Return one row per gross revenue cell and contributing bill.

    ``bill_mny`` is the bill's amount for the cell's code, and ``share_mny`` is the unrounded portion
    allocated to the cell's region. A cell's shares sum to its gross revenue, apart from rounding in
    ratio cells. Lines are scanned once and reused for both cells and bills.
    """
    bill_codes = materialise_as_parquet(
        plan.bill_codes(plan.source_bills()).drop("loaded_dtm"), "bill-codes"
    )
    slices = revenue.aggregate_revenue_slices(
        bill_codes, plan.lookups.account_region_codes
    )
    cells = (
        plan.postings(slices)
        .filter(IS_REVENUE_POSTING)
        .selectExpr(*BOOK_KEY, *CELL_KEY, "route", f"{_CELL_FRACTION_SQL} AS fraction")
        .groupBy(*BOOK_KEY, "revenue_code_id", "route")
        .agg(F.expr("collect_set(struct(region_code, fraction)) AS regions"))
    )
    matching_regions_sql = (
        "filter(regions, r -> route != 'ACCOUNT' OR r.region_code = sales_region_id)"
    )
    bill_amount_sql = "if(route = 'ACCOUNT', amount_mny * invoice_rows, billed_mny)"
    return (
        revenue.with_sales_region(bill_codes, plan.lookups.sales_regions)
        .join(materialise_as_parquet(cells, "cells"), [*BOOK_KEY, "revenue_code_id"])
        .selectExpr(
            "*", f"inline({matching_regions_sql})", f"{bill_amount_sql} AS bill_mny"
        )
        .withColumn("share_mny", F.expr("bill_mny * fraction"))
        .select(*EXTRACTION_KEY, *CELL_KEY, *BILL_KEY, "route", "bill_mny", "share_mny")
    )
