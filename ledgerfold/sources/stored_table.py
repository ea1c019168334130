"""A result table with atomic, idempotent writes.

Spark's built-in overwrite clears the target before the new files are in place and cannot read the
data it replaces. Here, each write goes to its own directory and becomes visible through a small
commit file, which lists the directories in the new table snapshot::

    ledger/write=3f9c.../ext_group_id=721/part-*.parquet
    ledger/_commits/00000001.3f9c....json

Nothing is ever deleted. Directories not referenced by the latest commit are historical and can be
kept or expired by the storage retention policy; commit files must be retained. A table supports
one writer at a time, and a write is rejected if another writer has committed since it started.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.folders import Folder, Journal, unfenced
from ledgerfold.sources.schemas import TableSchema

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A Parquet table under ``path``, optionally partitioned by one integer or date column.

    Writes accept a ``label``, such as a batch ID, as an idempotency key: each is applied only once.
    ``fence`` is called before every commit and raises if this job is no longer allowed to write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        partition_by: str | None = None,
        *,
        fence: Callable[[], None] = unfenced,
        rows_per_file: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._commits = Journal(spark, f"{self.path}/_commits", fence)
        self._options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}

    def exists(self) -> bool:
        return self._commits.last() is not None

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._commits.size()

    def has_applied(self, label: str) -> bool:
        return self._commits.find(label) is not None

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the current snapshot's directories, optionally filtered by partition."""
        current_folders = self._current()
        if partitions is not None:
            current_folders = filter(self._is_among(partitions), current_folders)
        return [f"{self.path}/{folder}" for folder in current_folders]

    def superseded(self) -> list[str]:
        """Return write directories with no current data. Call only while no job is writing."""
        active_dirs = {folder.partition("/")[0] for folder in self._current()}
        write_dirs = Folder(self.spark, self.path).names("write=*")
        return [
            f"{self.path}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in active_dirs
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. An unwritten table is empty."""
        folders = self.folders(partitions)
        if not folders:
            return self.schema.empty(self.spark)
        reader = self.spark.read.schema(self.schema.ddl + ", write string")
        snapshot_df = reader.load(folders, "parquet", basePath=self.path)
        return snapshot_df.selectExpr(*self.schema.columns)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write(df, lambda folder: False, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, lambda folder: True, label)

    def replace_partitions(
        self, partitions: Iterable, df: DataFrame, label: str | None = None
    ) -> None:
        """Logically drop the given partitions and append ``df``, which may span any partitions."""
        self._write(df, self._is_among(partitions), label)

    def _write(
        self, df: DataFrame, is_replaced: Callable[[str], bool], label: str | None
    ) -> None:
        if label is not None and self.has_applied(label):
            return
        base_version = self._commits.size()
        retained_dirs = [
            folder for folder in self._current() if not is_replaced(folder)
        ]
        write_id = uuid.uuid4().hex
        write_dir = f"write={write_id}"
        target_path = f"{self.path}/{write_dir}"
        df.selectExpr(*self.schema.columns).write.save(
            target_path, "parquet", partitionBy=self.partition_by, **self._options
        )
        new_dirs = [write_dir]
        if self.partition_by:
            new_dirs = [
                f"{write_dir}/{name}"
                for name in Folder(self.spark, target_path).names()
            ]
        self._commits.add(
            write_id if label is None else label,
            retained_dirs + new_dirs,
            after=base_version,
        )

    def _current(self) -> list[str]:
        return self._commits.last() or []

    def _is_among(self, partitions: Iterable) -> Callable[[str], bool]:
        partition_dirs = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}"
            for v in partitions
        }
        return lambda folder: folder.partition("/")[2] in partition_dirs
