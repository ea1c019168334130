"""Reconciliation of billed to booked revenue for any run in a store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.functions.wide import checked_sum
from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators.register import with_ledger_totals
from ledgerfold.sources.run_store import RunStore

#: Maps each measure to its amount expression and the predicate that selects its extractions.
_MEASURES = {
    "billed_mny": ("tot_revenue_mny", "NOT is_surplus"),
    "failed_mny": ("tot_revenue_mny", "NOT is_surplus AND failed"),
    "lost_mny": ("tot_revenue_mny - allocated_mny", "NOT is_surplus AND NOT failed"),
    "doubled_mny": ("allocated_mny", "is_surplus AND NOT failed"),
    "booked_mny": ("allocated_mny", "NOT failed"),
}


def tie_out(
    store: RunStore, group: int | None = None, run_date: date | None = None
) -> DataFrame:
    """Reconcile revenue per run, company and VAT month: billed - failed - lost + doubled = booked.

    ``lost_mny`` is the difference left unallocated for lack of a default cell. ``doubled_mny`` is
    booked by carried-over extractions that duplicate another in the same run. All runs are included
    unless ``group`` or ``run_date`` is given. Only the store is read, and a run that was later
    invalidated still reports what it booked.
    """
    processed = store.register().filter("processed_group IS NOT NULL")
    if group is not None:
        processed = processed.filter(F.col("processed_group") == group)
    if run_date is not None:
        processed = processed.filter(F.col("extraction_dat") == run_date)
    group_ids = [
        group_id
        for (group_id,) in processed.select("processed_group").distinct().collect()
    ]

    def read_audit_for_runs(table: str) -> DataFrame:
        return store.audit_table(table).filter(F.col("ext_group_id").isin(group_ids))

    failures = read_audit_for_runs("failure_log").selectExpr(
        "extraction_seq", "true AS failed"
    )
    duplicate_window = Window.partitionBy("processed_group", *EXTRACTION_KEY).orderBy(
        F.desc("extraction_seq")
    )
    sums = {
        name: checked_sum(f"if({predicate}, {amount}, 0)")
        for name, (amount, predicate) in _MEASURES.items()
    }
    return (
        with_ledger_totals(processed, read_audit_for_runs("audit_byregion"))
        .join(failures.distinct(), "extraction_seq", "left")
        .fillna({"failed": False})
        .withColumn("is_surplus", F.row_number().over(duplicate_window) > 1)
        .groupBy(
            F.col("processed_group").alias("ext_group_id"),
            F.col("extraction_dat").alias("run_date"),
            "invoicing_co_id",
            month_start(F.col("vat_date")).alias("vat_month"),
        )
        .agg(*(F.expr(total).alias(name) for name, total in sums.items()))
    )
