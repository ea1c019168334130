"""Journal entries for a rerun: reverse the old group and book the new one."""

from pyspark.sql import DataFrame

from ledgerfold.keys import CELL_KEY, CELL_AMOUNT_COLUMNS, EXTRACTION_KEY


def build_reversal_entries(extractions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the cells of successful ``extractions`` with their amounts negated."""
    return _entries(extractions, ledger, "REVERSAL", "-")


def build_booking_entries(extractions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the cells of successful ``extractions``. Failed ones are never sent to accounting."""
    return _entries(extractions, ledger, "BOOKING", "+")


def _entries(
    extractions: DataFrame, ledger: DataFrame, entry_kind: str, sign: str
) -> DataFrame:
    successful = extractions.filter("status = 'SUCCESS'")
    return successful.join(ledger.drop("ext_group_id"), "extraction_seq").selectExpr(
        f"'{entry_kind}' AS entry_kind",
        "extraction_seq",
        "ext_group_id AS entry_group_id",
        *EXTRACTION_KEY,
        *CELL_KEY,
        *(f"{sign}{amount_col} AS {amount_col}" for amount_col in CELL_AMOUNT_COLUMNS),
    )
