"""Accounting period close across all runs and reruns in a store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.functions.wide import checked_sum
from ledgerfold.sources.run_store import RunStore

_LEDGER_ACCOUNT_KEY = ("invoicing_co_id", "vat_month", "region_code")


def _build_as_of_filter(date_column: str) -> str:
    return f"booked_dat <= {date_column} AND (reversed_dat IS NULL OR reversed_dat > {date_column})"


def _build_period_filter(date_column: str) -> str:
    return f"{date_column} <= closing_date AND (previous_date IS NULL OR {date_column} > previous_date)"


#: Maps each measure to the predicate that selects its movements.
_MEASURE_FILTERS = {
    "opening_mny": _build_as_of_filter("previous_date"),
    "booked_mny": _build_period_filter("booked_dat"),
    "reversed_mny": _build_period_filter("reversed_dat"),
    "closing_mny": _build_as_of_filter("closing_date"),
}


def compute_revenue_movements(store: RunStore) -> DataFrame:
    """Aggregate net revenue by company, VAT month, sales region, booking date and reversal date.

    A successful extraction is booked on the date of the run that processed it, and reversed on the
    date of the rerun that invalidated it. Failed extractions are excluded.
    """
    succeeded = store.register().filter("nvl(prior_status, status) = 'SUCCESS'")
    extraction_dates = succeeded.select(
        "extraction_seq",
        F.col("processed_group").alias("ext_group_id"),
        "invoicing_co_id",
        month_start(F.col("vat_date")).alias("vat_month"),
        F.col("extraction_dat").alias("booked_dat"),
        F.col("invalidated_dat").alias("reversed_dat"),
    )
    return (
        store.audit_table("audit_byregion")
        .join(extraction_dates, ["extraction_seq", "ext_group_id"])
        .groupBy(*_LEDGER_ACCOUNT_KEY, "booked_dat", "reversed_dat")
        .agg(F.expr(checked_sum("post_general_mny")).alias("money"))
    )


def period_close(store: RunStore, closing_dates: Sequence[date]) -> DataFrame:
    """Roll revenue forward per closing date, company, VAT month and sales region.

    Each row satisfies opening + booked - reversed = closing. A period excludes the previous closing
    date and includes its own. Every key booked by then has a row, even with no movement in the
    period. Only the store is read, and entries dated after a close cannot change it.
    """
    if not closing_dates or list(closing_dates) != sorted(set(closing_dates)):
        raise ValueError("closings need rising dates")
    periods = (
        F.struct(
            F.lit(previous).cast("date").alias("previous_date"),
            F.lit(current).alias("closing_date"),
        )
        for previous, current in zip([None, *closing_dates], closing_dates)
    )
    sums = {
        name: checked_sum(f"if({predicate}, money, 0)")
        for name, predicate in _MEASURE_FILTERS.items()
    }
    return (
        compute_revenue_movements(store)
        .select("*", F.inline(F.array(*periods)))
        .filter("booked_dat <= closing_date")
        .groupBy("closing_date", *_LEDGER_ACCOUNT_KEY)
        .agg(*(F.expr(total).alias(name) for name, total in sums.items()))
    )
