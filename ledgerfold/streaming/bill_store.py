"""The static side of a stream-static join, precomputed to avoid re-aggregating it per batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.keys import BILL_KEY
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.runtime import materialise_as_parquet
from ledgerfold.sources import tables
from ledgerfold.sources.file_index import FileIndex
from ledgerfold.sources.folders import Folder
from ledgerfold.sources.schemas import TableSchema
from ledgerfold.sources.stored_table import StoredTable

#: Caps file size so that a late-arriving bill costs at most one extra read of a few megabytes.
BILLS_PER_FILE = 250_000

#: Use a full scan when the ratio of stored rows to batch rows is at most this value.
FULL_SCAN_RATIO = 16


class BillStore:
    """A lookup table of bill keys plus the ``ddl`` columns, clustered by their date column ``day``.

    A batch's bills usually span only a few days, and therefore only a few files. A file index
    prunes the rest. A batch that is large relative to the store uses a full scan instead, which is
    cheaper than the index lookup and avoids sending a Bloom filter through the driver.

    ``build`` is called once, for the first batch. If its source tables change, restart the job in
    a new directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        day: str,
        build: Callable[[], DataFrame],
    ) -> None:
        schema = TableSchema(f"account_num string, bill_seq bigint, {ddl}")
        self._table = StoredTable(spark, path, schema, rows_per_file=BILLS_PER_FILE)
        self._index = FileIndex(self._table, f"{path}-index")
        self._day = day
        self._build = build
        self._bytes: int | None = None
        self._rows: int | None = None

    def meet(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the batch (scanned only once) and a superset of the stored rows for its bills."""
        if self._bytes is None:
            if not self._table.exists():
                rebalanced_df = self._build().hint("rebalance", self._day)
                self._table.replace(
                    rebalanced_df.sortWithinPartitions(self._day, *BILL_KEY)
                )
            self._bytes = Folder(self._table.spark, self._table.path).size()
        if self._bytes <= tables.SMALL_TABLE_BYTES:
            return batch_df, self._table.read()
        batch_df = materialise_as_parquet(batch_df, "batch")
        if self._rows is None:
            self._rows = self._table.read().count()
        if self._rows <= FULL_SCAN_RATIO * batch_df.count():
            return batch_df, self._table.read()
        keys_df = batch_df.select(*BILL_KEY).distinct()
        key_count = keys_df.count()
        return batch_df, bloom_semi_join(
            self._index.rows_near(keys_df, key_count), keys_df, BILL_KEY, key_count
        )
