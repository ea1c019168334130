"""Maintain a deduplicated invoice table from a stream that may redeliver documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.upsert import keep_latest
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.streaming.job import StreamJob

_DOCUMENT_SCHEMA = TableSchema(
    "account_num string, bill_sequence bigint, invoice_type string, invoicing_co_name string, "
    "vat_date date, ext_group_id bigint, loaded_dtm timestamp, deliveries bigint",
    key=SOURCE_SCHEMAS["inv_summary"].key,
)
_DEDUP_ORDER_COLUMNS = ("loaded_dtm", "ext_group_id", "vat_date", "invoicing_co_name")
_HAS_KEY = "bill_sequence IS NOT NULL AND invoice_type IS NOT NULL"


class InvoiceUpsert(StreamJob):
    """Keep the latest row for each document and count its ``deliveries``.

    Each batch is deduplicated and appended without reading the stored rows; the two are merged on
    read and during compaction. Rows with a null bill sequence or invoice type are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._documents = self._change_log("documents", _DOCUMENT_SCHEMA, _latest)
        self._quarantine = self._table("quarantine", SOURCE_SCHEMAS["inv_summary"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._quarantine.append(batch_df.filter(f"NOT ({_HAS_KEY})"), label)
        valid_df = batch_df.filter(_HAS_KEY).withColumn("deliveries", F.lit(1))
        self._documents.add(_latest(valid_df), label)

    def result(self) -> DataFrame:
        return self._documents.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()


def _latest(rows: DataFrame) -> DataFrame:
    latest_df = keep_latest(
        rows, _DOCUMENT_SCHEMA.key, _DEDUP_ORDER_COLUMNS, tally="deliveries"
    )
    return latest_df.select(*_DOCUMENT_SCHEMA.columns)
