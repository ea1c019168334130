"""Backfill in multiple runs, as if each had been executed on its own run date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_midnight
from ledgerfold.plans.run import run_extraction
from ledgerfold.settings import RunSettings
from ledgerfold.sources.run_store import FolderStore
from ledgerfold.sources.tables import BillingTables


def run_cycles(
    spark: SparkSession, tables: BillingTables, path: str, cycles: Sequence[RunSettings]
) -> FolderStore:
    """Execute one run per cycle, in the given order, in a new store at ``path``.

    Each run reads the documents loaded before its run date, except the last, which reads them all.
    A late-arriving invoice is booked once, by a later run, in a separate extraction.
    """
    run_dates = [settings.run_date for settings in cycles]
    if not run_dates or run_dates != sorted(set(run_dates)):
        raise ValueError("cycles need rising run dates")
    store = FolderStore(spark, path, tables)
    for settings in cycles[:-1]:
        documents = tables["inv_summary"].filter(
            F.col("loaded_dtm") < utc_midnight(settings.run_date)
        )
        run_extraction(tables.replace(inv_summary=documents), store, settings)
    run_extraction(tables, store, cycles[-1])
    return store
