"""Queries on the reconciled regional ledger, extraction failures and downstream outputs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators import books, reconciliation
from ledgerfold.plans import deliveries, restatement, stored_ledger
from ledgerfold.queries.common import Source, resolve_plan
from ledgerfold.reports import drill_through, management
from ledgerfold.runtime import new_scratch_path
from ledgerfold.settings import CLASSES_WITHOUT_INTERIM
from ledgerfold.sources import ledger_files


def extraction_failure_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return every failure reason per extraction, from validation through reconciliation."""
    return books.failure_log(resolve_plan(spark, source).source_books()).drop("scope")


def failure_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extraction count and amount blocked by each failure, to prioritise fixes."""
    return books.failure_impact(resolve_plan(spark, source).source_books())


def extraction_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed and allocated amounts, their difference and the reconciliation outcome.

    Extractions with a failed code are excluded.
    """
    books_df = resolve_plan(spark, source).source_books().filter("outcome IS NOT NULL")
    amount_cols = ("billed_mny", "allocated_mny", "diff_mny")
    return books_df.select(
        *EXTRACTION_KEY, *amount_cols, "plug_code_id", "plug_region", "outcome"
    )


def reconciliation_difference_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Split each reconciliation difference by cause, which the default cell would otherwise mask."""
    books_df = resolve_plan(spark, source).source_books()
    return reconciliation.split_difference_by_cause(books_df).drop("scope")


def regional_revenue_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Write and read back the main output: revenue per extraction, code and sales region."""
    table = stored_ledger.open_ledger_table(spark, new_scratch_path(spark, "ledger"))
    stored_ledger.write_ledger(resolve_plan(spark, source), table)
    return table.read().drop("source_group")


def paged_regional_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Build the same ledger with discounts applied level by level, so books can span rows."""
    plan = resolve_plan(spark, source)
    return reconciliation.ledger(
        plan.paged_books(plan.slices(plan.source_bills())), EXTRACTION_KEY
    )


def ledger_drill_through(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each gross regional revenue cell to its source bills and their shares."""
    return drill_through.trace_cells_to_bills(resolve_plan(spark, source))


def history_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill every earlier run's ledger with the current configuration and return the totals."""
    table = stored_ledger.open_ledger_table(spark, new_scratch_path(spark, "backfill"))
    return stored_ledger.backfill(resolve_plan(spark, source), table)


def ledger_restatement_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return the correcting entries for reclassifying interim bills as periodic."""
    return restatement.compute_bill_class_delta(
        resolve_plan(spark, source), CLASSES_WITHOUT_INTERIM
    )


def exact_shares_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return the correcting entries for computing all shares exactly instead of with doubles."""
    return restatement.compute_exact_shares_delta(resolve_plan(spark, source))


def gross_to_net_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up gross revenue, discounts and net revenue of successful extractions, with subtotals."""
    books_df = resolve_plan(spark, source).source_books()
    return management.roll_up_gross_to_net(
        reconciliation.ledger(reconciliation.filter_successful_books(books_df))
    )


def ledger_file_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the successful extractions for accounting and read back the exported lines."""
    books_df = resolve_plan(spark, source).source_books()
    export_dir = new_scratch_path(spark, "export")
    ledger_files.export_ledger(
        reconciliation.ledger(reconciliation.filter_successful_books(books_df)),
        export_dir,
    )
    return ledger_files.read_export(spark, export_dir)


def region_cell_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert pending revenue into the cell table in quarterly batches, replaying the last one."""
    table = deliveries.open_cell_table(spark, new_scratch_path(spark, "cells"))
    batches = deliveries.build_quarterly_deliveries(resolve_plan(spark, source))
    for batch_name, cells in batches + batches[-1:]:
        deliveries.merge_delivery(table, batch_name, cells)
    return table.read()
