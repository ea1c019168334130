"""Streaming join of bills to invoices, used to detect bills that are not invoiced in time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.codes import bill_class
from ledgerfold.functions.dates import to_micros, period_number
from ledgerfold.keys import BILL_KEY
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.invoices import filter_invoices
from ledgerfold.runtime import materialise_as_parquet
from ledgerfold.settings import STANDARD_CLASSES, BillClasses
from ledgerfold.sources.schemas import TableSchema
from ledgerfold.streaming.job import StreamJob

_MATCH_SCHEMA = TableSchema(
    "account_num string, bill_seq bigint, bill_dtm timestamp, loaded_dtm timestamp, period bigint"
)


class BillInvoiceMatch(StreamJob):
    """Left-join a stream of bills to the invoices loaded at most ``max_delay`` after each bill.

    An unmatched bill gets a row with a null ``loaded_dtm``, which is retracted if its invoice
    arrives late. A watermarked join could not retract that row, so both streams are stored in a
    table partitioned by ``period`` of bill time instead. Each micro-batch looks up its bill keys
    in the partitions it touches and appends the new rows to the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classes: BillClasses = STANDARD_CLASSES,
        max_delay: timedelta = timedelta(hours=24),
        period: timedelta = timedelta(days=7),
    ) -> None:
        super().__init__(spark, folder)
        self._classes = classes
        self._within = to_micros(max_delay)
        self._period = period
        self._arrivals = self._table("arrivals", _MATCH_SCHEMA, partition_by="period")
        self._matches = self._change_log(
            "matches", _MATCH_SCHEMA, _drop_stale_unmatched_rows
        )

    def prepare(self, billsummary: DataFrame, documents: DataFrame) -> DataFrame:
        """Union both streams, replicating each invoice to every period that may hold its bill."""
        issued_at = F.col("bill_dtm")
        loaded_at = F.col("loaded_dtm")
        min_issued_at = F.timestamp_micros(F.unix_micros(loaded_at) - self._within)
        periods = F.sequence(
            *(period_number(ts, self._period) for ts in (min_issued_at, loaded_at))
        )
        extractable_bills = billsummary.filter(
            bill_class(F.col("bill_type_id"), self._classes).isNotNull()
        )
        bills = extractable_bills.withColumn(
            "period", period_number(issued_at, self._period)
        )
        invoices = filter_invoices(documents).withColumn("period", F.explode(periods))
        return bills.unionByName(invoices, allowMissingColumns=True).select(
            *_MATCH_SCHEMA.columns
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Match the batch and store it last, so a replay sees the same history or is a no-op."""
        batch = materialise_as_parquet(batch, "batch")
        row_count, periods = batch.selectExpr("count(*)", "collect_set(period)").first()
        history = bloom_semi_join(
            self._arrivals.read(periods), batch, BILL_KEY, row_count
        )
        new_bill_matches = self._pairs(batch, history.union(batch), "left")
        self._matches.add(
            new_bill_matches.union(self._pairs(history, batch, "inner")), label
        )
        self._arrivals.append(batch, label)

    def result(self) -> DataFrame:
        return self._matches.read().drop("period")

    def overdue(self, now: datetime) -> DataFrame:
        """Return the unmatched bills whose invoice deadline has passed as of ``now``."""
        elapsed_micros = F.unix_micros(F.lit(now)) - F.unix_micros("bill_dtm")
        return self.result().filter(
            F.isnull("loaded_dtm") & (elapsed_micros > self._within)
        )

    def _pairs(self, bills: DataFrame, invoices: DataFrame, how: str) -> DataFrame:
        bills = bills.filter("bill_dtm IS NOT NULL").drop("loaded_dtm").alias("bill")
        invoices = (
            invoices.filter("loaded_dtm IS NOT NULL").drop("bill_dtm").alias("invoice")
        )
        join_condition = F.expr(
            f"""
            bill.account_num = invoice.account_num AND bill.bill_seq = invoice.bill_seq
            AND bill.period = invoice.period
            AND unix_micros(loaded_dtm) - unix_micros(bill_dtm) BETWEEN 0 AND {self._within}"""
        )
        return bills.join(invoices, join_condition, how).select("bill.*", "loaded_dtm")


def _drop_stale_unmatched_rows(matches: DataFrame) -> DataFrame:
    """Drop the unmatched rows of bills that have since been matched to an invoice."""
    join_keys = [*BILL_KEY, "bill_dtm"]
    matched = matches.filter("loaded_dtm IS NOT NULL")
    return matched.unionByName(
        matches.filter("loaded_dtm IS NULL").join(matched, join_keys, "left_anti")
    )
