"""Hourly alerts for incoming bill lines whose revenue codes prevent extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_hour
from ledgerfold.operators.lines import filter_revenue_lines, with_code_fault
from ledgerfold.operators.upsert import upsert_additive
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.streaming.job import StreamJob

_HOURLY_COUNTS_SCHEMA = TableSchema(
    "hour_start timestamp, line_count bigint, bad_lines bigint, unknown_lines bigint, "
    "rejected_mny bigint",
    key=("hour_start",),
)
_REJECTED_LINE_SCHEMA = TableSchema(
    f"{SOURCE_SCHEMAS['billdetails'].ddl}, code_fault string"
)


class CodeAlerts(StreamJob):
    """Quarantine streamed bill lines with malformed or unknown codes and report them by UTC hour.

    Hours without errors are also counted, because a late-arriving line can still trigger an alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, revenue_codes_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._revenue_codes = revenue_codes_df
        self._hours = self._table("hours", _HOURLY_COUNTS_SCHEMA)
        self._quarantine = self._table("quarantine", _REJECTED_LINE_SCHEMA)

    def prepare(self, billdetails_df: DataFrame) -> DataFrame:
        return with_code_fault(
            filter_revenue_lines(billdetails_df), self._revenue_codes
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._quarantine.append(batch_df.filter("code_fault IS NOT NULL"), label)
        hourly_df = batch_df.groupBy(
            utc_hour(F.col("created_dtm")).alias("hour_start")
        ).agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(code_fault = 'BAD_CODE') AS bad_lines"),
            F.expr("count_if(code_fault = 'UNKNOWN_CODE') AS unknown_lines"),
            F.expr("sum(if(code_fault IS NULL, 0, amount_mny)) AS rejected_mny"),
        )
        self._hours.replace(
            upsert_additive(self._hours.read(), hourly_df, _HOURLY_COUNTS_SCHEMA.key),
            label,
        )

    def result(self) -> DataFrame:
        return self._hours.read().filter("bad_lines + unknown_lines > 0")

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()
