"""A merge-on-read table whose write cost is proportional to the size of the changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.sources.schemas import TableSchema
from ledgerfold.sources.stored_table import StoredTable

#: Number of writes in a tier that triggers compaction into a single write in the next tier.
WRITES_PER_TIER = 8


class ChangeLog:
    """A change log with tiered compaction.

    ``merge`` must support partial aggregation: pre-merging some rows must not change the result.

    Compaction keeps the file count low and rewrites a row only once per eightfold increase in the
    number of writes: five times in a year of 15-minute batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = StoredTable(
            spark, path, TableSchema(f"{schema.ddl}, tier int"), "tier"
        )
        self._merge = merge

    def version(self) -> int:
        """Return the table version, which increases with every write."""
        return self._table.version()

    def add(self, changes: DataFrame, label: str) -> None:
        """Append ``changes`` and compact any full tiers. Idempotent per ``label``."""
        self._table.append(changes.withColumn("tier", F.lit(0)), label)
        tier = 0
        while len(self._table.folders([tier])) >= WRITES_PER_TIER:
            merged = self._merge(self._table.read([tier]).drop("tier"))
            self._table.replace_partitions(
                [tier], merged.withColumn("tier", F.lit(tier + 1))
            )
            tier += 1

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the merged rows. ``predicate`` must match all or none of a key's changes."""
        changes = self._table.read().drop("tier")
        return self._merge(changes if predicate is None else changes.filter(predicate))
