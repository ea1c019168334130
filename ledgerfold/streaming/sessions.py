"""Sessionisation of billing activity. An extraction can start once a session has ended."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.codes import bill_class
from ledgerfold.functions.dates import to_micros, period_number
from ledgerfold.settings import STANDARD_CLASSES, BillClasses
from ledgerfold.sources.schemas import TableSchema
from ledgerfold.streaming.job import StreamJob

_SESSION_SCHEMA = TableSchema(
    "bill_type_name string, first_dtm timestamp, last_dtm timestamp, bill_count bigint"
)


class BillingSessions(StreamJob):
    """Group a stream of bills into sessions per class, splitting at gaps longer than ``max_gap``.

    A session window keyed by class would skew nearly all bills onto one task. Instead the state
    holds one row per class and time slot of length ``max_gap``. Bills in a slot always share a
    session, so sessions are built by merging slots, and a late bill can still merge two sessions.
    The state is tiny, so start the job with few shuffle partitions: each gets its own state store.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classes: BillClasses = STANDARD_CLASSES,
        max_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self._classes = classes
        self._pause = max_gap
        self._sessions = self._table("sessions", _SESSION_SCHEMA)

    def prepare(self, billsummary: DataFrame) -> DataFrame:
        class_name = bill_class(F.col("bill_type_id"), self._classes)
        return (
            billsummary.withColumn("bill_type_name", class_name)
            .filter("bill_type_name IS NOT NULL")
            .groupBy(
                "bill_type_name",
                period_number(F.col("bill_dtm"), self._pause).alias("slot"),
            )
            .agg(
                F.expr("min(bill_dtm) AS first_dtm"),
                F.expr("max(bill_dtm) AS last_dtm"),
                F.expr("count(*) AS bill_count"),
            )
        )

    def apply(self, slots: DataFrame, label: str) -> None:
        class_window = Window.partitionBy("bill_type_name").orderBy("slot")
        gap = F.unix_micros("first_dtm") - F.unix_micros(
            F.lag("last_dtm").over(class_window)
        )
        sessions = (
            slots.withColumn("is_new", gap > to_micros(self._pause))
            .withColumn("session", F.count_if("is_new").over(class_window))
            .groupBy("bill_type_name", "session")
            .agg(
                F.expr("min(first_dtm) AS first_dtm"),
                F.expr("max(last_dtm) AS last_dtm"),
                F.expr("sum(bill_count) AS bill_count"),
            )
        )
        # Omit the label: the write is already idempotent, and Spark commits state only if it runs.
        self._sessions.replace(sessions)

    def result(self) -> DataFrame:
        return self._sessions.read()

    def ended(self, now: datetime) -> DataFrame:
        """Return the sessions that no bill issued at or after ``now`` can extend."""
        gap = F.unix_micros(F.lit(now)) - F.unix_micros("last_dtm")
        return self.result().filter(gap > to_micros(self._pause))
