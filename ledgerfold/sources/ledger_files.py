"""Export the ledger as text files for the accounting system."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import format_day_first
from ledgerfold.functions.money import currency_text
from ledgerfold.keys import CELL_AMOUNT_COLUMNS
from ledgerfold.sources.folders import Folder

#: The current export's directory, and the marker file that identifies it as a ledger export.
_CURRENT_EXPORT_DIR = "ledger"
_MARKER_FILE = "_LEDGER_EXPORT"


def export_ledger(
    cells: DataFrame, path: str, archive_path: str | None = None
) -> list[str]:
    """Write one line per cell to ``path/ledger`` and return the per-company partition paths.

    The export is staged and swapped in only once complete, so ``path`` never mixes two exports.
    Earlier exports are retained as an audit trail in ``archive_path``, which must be on the same
    file system and defaults to ``<path>-archive``.
    """
    spark, path = cells.sparkSession, path.rstrip("/")
    export_dir = Folder(spark, f"{path}/{_CURRENT_EXPORT_DIR}")
    if export_dir.exists() and not export_dir.names(_MARKER_FILE):
        raise FileExistsError(f"{export_dir.path} is not a ledger export")
    now = datetime.now(timezone.utc)
    prefix = f"{archive_path or f'{path}-archive'}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = Folder(spark, f"{prefix}-draft")
    lines = cells.select("invoicing_co_id", _format_export_line())
    lines.write.partitionBy("invoicing_co_id").text(staging_dir.path)
    staging_dir.add_file(_MARKER_FILE, b"")
    if export_dir.exists():
        export_dir.move_to(f"{prefix}-replaced")
    staging_dir.move_to(export_dir.path)
    return [f"{export_dir.path}/{name}" for name in export_dir.names()]


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the current export, including the company partition column."""
    export_dir = Folder(spark, f"{path}/{_CURRENT_EXPORT_DIR}")
    schema = "export_line string, invoicing_co_id bigint"
    if export_dir.names():
        lines = spark.read.schema(schema).text(export_dir.path)
    else:
        lines = spark.createDataFrame([], schema)
    return lines.select("invoicing_co_id", "export_line")


def _format_export_line() -> Column:
    """Format a cell as an unquoted, pipe-delimited line.

    Example: ``2|PERIODIC|31/12/2024|70|01|10.500|9.000|-0.050``.
    """
    return F.concat_ws(
        "|",
        "invoicing_co_id",
        "bill_type_name",
        format_day_first(F.col("vat_date")),
        "revenue_code_id",
        F.translate("region_code", "|\r\n", "   "),
        *(currency_text(F.col(amount_col)) for amount_col in CELL_AMOUNT_COLUMNS),
    )
