"""Persist the ledger, partitioned by source group, without numbering or claiming anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.keys import BOOK_KEY
from ledgerfold.operators import invoices, paged_books, reconciliation
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint, materialise_as_parquet
from ledgerfold.sources.schemas import LEDGER_SCHEMA, TableSchema
from ledgerfold.sources.stored_table import StoredTable


def open_ledger_table(spark: SparkSession, path: str) -> StoredTable:
    schema = TableSchema(f"source_group bigint, {LEDGER_SCHEMA.ddl}")
    return StoredTable(spark, path, schema, partition_by="source_group")


def write_ledger(plan: LedgerPlan, table: StoredTable) -> None:
    """Overwrite the partition for the plan's source group with its current ledger."""
    books_df = plan.fitted_books(plan.slices(plan.source_bills()))
    _replace_groups(table, [plan.settings.source_group], books_df)


def backfill(
    plan: LedgerPlan, table: StoredTable, groups: Sequence[int] | None = None
) -> DataFrame:
    """Rebuild the ledgers of earlier runs (all by default) in one pass over the bill lines.

    Other partitions are unchanged. Returns the status and totals of each rebuilt extraction.
    """
    bills = plan.claimed_bills()
    if groups is None:
        claimed_invoices = plan.tables["inv_summary"].filter("ext_group_id > 0")
        groups = [
            row.ext_group_id
            for row in claimed_invoices.select("ext_group_id").distinct().collect()
        ]
    bills = materialise_as_parquet(
        bills.filter(F.col("scope").isin(list(groups))), "bills"
    )
    pages = plan.fitted_books(plan.slices(bills))
    books_df = checkpoint(
        pages.select(*BOOK_KEY, "overleaf", *reconciliation.CLOSING_COLUMNS)
    )
    _replace_groups(table, groups, books_df)
    extraction_keys = invoices.extraction_list(bills).select(*BOOK_KEY)
    return (
        extraction_keys.join(
            paged_books.summarise_results(books_df), list(BOOK_KEY), "left"
        )
        .fillna(
            {
                "status": "SUCCESS",
                "tot_revenue_mny": 0,
                "cell_count": 0,
                "allocated_mny": 0,
            }
        )
        .withColumnRenamed("scope", "source_group")
    )


def _replace_groups(
    table: StoredTable, groups: Sequence[int], books_df: DataFrame
) -> None:
    cells = reconciliation.ledger(books_df).withColumnRenamed("scope", "source_group")
    table.replace_partitions(groups, cells)
