"""An exact bill-to-file index for file pruning, supporting lookups of any number of bills.

Per-file min/max statistics and Bloom filters prune nothing once a lookup has thousands of keys.
This index instead stores one row per account, mapping each of its bills to a file. The row count
does not grow with the length of the history, and each bill adds about two bytes to a row.
"""

from __future__ import annotations

from functools import cached_property
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.sources.folders import Folder
from ledgerfold.sources.schemas import TableSchema
from ledgerfold.sources.stored_table import StoredTable

#: Maximum number of key hashes pushed down to the Parquet reader for page skipping.
MAX_POINT_LOOKUPS = 1_000

#: Large accounts are split into one index row per 256 bill sequence numbers.
_ACCOUNT_HASH_SQL = "xxhash64(account_num, shiftright(bill_seq, 8)) AS account_hash"
_INDEX_SCHEMA = TableSchema(
    "account_hash bigint, bills array<struct<bill_seq:bigint,file:bigint>>"
)


class FileIndex:
    """A file index for a write-once ``table``, stored at ``path`` and built on first use."""

    def __init__(self, table: StoredTable, path: str) -> None:
        self._table = table
        self._index = StoredTable(table.spark, path, _INDEX_SCHEMA)

    def files_of(self, bills: DataFrame, bill_count: int) -> list[str]:
        """Return the paths of files containing any of ``bills``, which has ``bill_count`` rows."""
        if not self._index.exists():
            self._build()
        lookup_keys = bills.selectExpr(_ACCOUNT_HASH_SQL, "bill_seq")
        index = self._index.read()
        if bill_count > MAX_POINT_LOOKUPS:
            index = bloom_semi_join(index, lookup_keys, ["account_hash"], bill_count)
        else:
            hashes = (f"{row.account_hash}L" for row in lookup_keys.collect())
            index = index.filter(f"account_hash IN ({', '.join(hashes) or 'NULL'})")
        matched_files = (
            index.join(lookup_keys.distinct(), "account_hash")
            .selectExpr("explode(filter(bills, bill -> bill.bill_seq = bill_seq).file)")
            .distinct()
        )
        checksums = {checksum for (checksum,) in matched_files.collect()}
        return [
            path for path, checksum in self._checksums.items() if checksum in checksums
        ]

    def rows_near(self, bills: DataFrame, bill_count: int) -> DataFrame:
        """Read all rows from the files returned by :meth:`files_of`."""
        files = self.files_of(bills, bill_count)
        return self._reader().parquet(*files) if files else self._table.read([])

    @cached_property
    def _checksums(self) -> dict[str, int]:
        """Map each path to the CRC32 of its file name. On a collision, both files are read."""
        return {
            f"{folder}/{name}": crc32(name.encode())
            for folder in self._table.folders()
            for name in Folder(self._table.spark, folder).names()
        }

    def _build(self) -> None:
        bill_files = (
            self._reader()
            .parquet(*self._table.folders())
            .selectExpr(
                _ACCOUNT_HASH_SQL, "bill_seq", "crc32(_metadata.file_name) AS file"
            )
        )
        bills = F.sort_array(F.collect_set(F.struct("bill_seq", "file"))).alias("bills")
        index = bill_files.groupBy("account_hash").agg(bills)
        self._index.replace(index.sortWithinPartitions("account_hash"))

    def _reader(self):
        return self._table.spark.read.schema(self._table.schema.ddl)
