"""Base class and shared helpers for streaming jobs.

No job uses a watermark, because late-arriving revenue must be counted regardless of the delay.
Job state is kept in stored tables, or in Spark's state store when it stays small. Writes are
labelled with the batch ID, so a batch replayed after a restart is applied exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.sources.change_log import ChangeLog
from ledgerfold.sources.parquet_schemas import read_validated_stream
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.sources.stored_table import StoredTable
from ledgerfold.streaming.bill_store import BillStore


def read_source_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using a source table's schema.

    If a file is missing a column that the job uses, the job fails before committing the batch.
    Replace the file with a valid one of the same name, then restart the job.
    """
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return read_validated_stream(reader, path, table_name, SOURCE_SCHEMAS[table_name])


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one shared directory.

    Restarting with the same directory resumes the job without losing or duplicating input.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger a batch every ``interval`` (e.g. "5 minutes")."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to :meth:`apply`."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest batch."""

    def _table(
        self, name: str, schema: TableSchema, partition_by: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def _change_log(
        self, name: str, schema: TableSchema, merge: Callable[[DataFrame], DataFrame]
    ) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, merge)

    def _bill_store(
        self, ddl: str, date_column: str, build: Callable[[], DataFrame]
    ) -> BillStore:
        return BillStore(self.spark, f"{self.folder}/bills", ddl, date_column, build)
