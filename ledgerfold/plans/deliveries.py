"""Incrementally load deliveries of billed revenue into a stored table of regional cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_date
from ledgerfold.keys import BOOK_KEY, CELL_KEY, EXTRACTION_KEY
from ledgerfold.operators.upsert import upsert_additive
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint
from ledgerfold.sources.schemas import EXTRACTION_DDL, TableSchema
from ledgerfold.sources.stored_table import StoredTable

_CELL_SCHEMA = TableSchema(
    f"{EXTRACTION_DDL}, revenue_code_id bigint, region_code string, orig_revenue_mny bigint, "
    "line_count bigint, deliveries bigint",
    key=(*EXTRACTION_KEY, *CELL_KEY),
)


def open_cell_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _CELL_SCHEMA)


def merge_delivery(table: StoredTable, delivery_name: str, cells: DataFrame) -> None:
    """Upsert a delivery's cells, adding to existing totals. Idempotent per ``delivery_name``."""
    updates = cells.withColumn("deliveries", F.lit(1))
    table.replace(
        upsert_additive(table.read(), updates, _CELL_SCHEMA.key), label=delivery_name
    )


def build_quarterly_deliveries(plan: LedgerPlan) -> list[tuple[str, DataFrame]]:
    """Return pending revenue by account sales region, as named deliveries in chronological order.

    Each delivery covers the invoices loaded in one UTC quarter. All deliveries share a single scan
    of the lines. Revenue from accounts without a sales region is excluded.
    """
    load_quarter = F.trunc(utc_date(F.col("loaded_dtm")), "quarter")
    bills = plan.bills(plan.source_documents(), load_quarter)
    mapped_bills = plan.with_regions(bills).filter("sales_region_id IS NOT NULL")
    revenue = plan.code_revenue(mapped_bills, per=[*BOOK_KEY, "sales_region_id"])
    cells = checkpoint(revenue.withColumnRenamed("sales_region_id", "region_code"))
    quarters = sorted(row.scope for row in cells.select("scope").distinct().collect())
    return [
        (str(quarter), cells.filter(F.col("scope") == quarter).drop("scope"))
        for quarter in quarters
    ]
