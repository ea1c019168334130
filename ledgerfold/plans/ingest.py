"""Ingest exported bill lines into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_month
from ledgerfold.operators.lines import parse_lines, with_code_fault
from ledgerfold.sources.bill_line_files import read_bill_lines
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.sources.stored_table import StoredTable

_LOADED_LINE_SCHEMA = TableSchema(
    f"{SOURCE_SCHEMAS['billdetails'].ddl}, revenue_code_id bigint, verdict string, "
    "unreadable_record string, quarantined int"
)
_VERDICT_SQL = """
    CASE WHEN unreadable_record IS NOT NULL THEN 'UNREADABLE'
         WHEN nvl(trim(group_attr_1), '') = '' THEN 'NO_CODE'
         ELSE nvl(code_fault, 'ACCEPTED') END"""


class LineIngestor:
    """Loads bill line exports and provides access to the ingested lines.

    Accepted and quarantined lines are two partitions of the same table, so each export is parsed
    once and committed to both atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = StoredTable(
            spark, path, _LOADED_LINE_SCHEMA, partition_by="quarantined"
        )

    def load(
        self, delivery_name: str, export_path: str, revenue_codes: DataFrame
    ) -> None:
        """Validate and store every line of an export. Previously loaded deliveries are skipped."""
        lines = parse_lines(read_bill_lines(self._lines.spark, export_path))
        checked_lines = (
            with_code_fault(lines, revenue_codes)
            .withColumn("verdict", F.expr(_VERDICT_SQL))
            .withColumn("quarantined", F.expr("int(verdict != 'ACCEPTED')"))
        )
        self._lines.append(checked_lines, label=delivery_name)

    def accepted(self) -> DataFrame:
        """Return the valid lines with their numeric ``revenue_code_id``."""
        return self._lines.read([0]).drop("verdict", "unreadable_record", "quarantined")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, unchanged, with their ``verdict``."""
        return self._lines.read([1]).drop("revenue_code_id", "quarantined")

    def control_totals(self) -> DataFrame:
        """Return line, amount and text totals per month and verdict, for source reconciliation."""
        return (
            self._lines.read()
            .groupBy(utc_month(F.col("created_dtm")).alias("line_month"), "verdict")
            .agg(
                F.expr("count(*) AS line_count"),
                F.expr("sum(nvl(sum_attr_1_value, 0)) AS amount_mny"),
                F.expr("count_if(line_text IS NULL) AS null_texts"),
                F.expr("sum(nvl(length(line_text), 0)) AS text_chars"),
            )
        )
