"""Shared helpers for the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.settings import RunSettings
from ledgerfold.sources.tables import BillingTables

#: Default settings for the queries: the normal run that closes billing year 2024.
YEAR_END_RUN = RunSettings(run_date=date(2025, 1, 6))

#: A directory of billing tables (uses the default settings), or the plan for any other run.
Source = str | LedgerPlan


def resolve_plan(spark: SparkSession, source: Source) -> LedgerPlan:
    if isinstance(source, LedgerPlan):
        return source
    return LedgerPlan(BillingTables.from_parquet(spark, source), YEAR_END_RUN)
