"""Exact deduplication against a persistent index of text digests.

Texts are duplicates if they are identical after removing whitespace. The index stores one row per
digest ever seen and is bucketed and sorted by digest, so the sort-merge join with a new batch
shuffles only the batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.classes import flag_class_representatives, deduplicate_by_class
from ledgerfold.llm.documents import (
    DOC_KEY,
    WHITE_SPACE,
    to_doc_id,
    select_key_and_text,
)
from ledgerfold.llm.shuffles import materialize
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import new_scratch_path
from ledgerfold.sources.folders import Folder


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text with its whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, f"[{WHITE_SPACE}]+", ""), 256))


class DigestIndex:
    """A persistent mapping from each ingested text's digest to its canonical document.

    The index is stored under ``path`` and can be reopened by later sessions. ``buckets`` applies
    only to a new index and defaults to the session's shuffle partition count. Concurrent writers
    are not supported. Bucketing requires a catalog table, which is created in ``database`` (the
    current database by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        database: str = "",
    ) -> None:
        self._spark = spark
        existing_dirs = Folder(spark, path).names("buckets-*")
        if existing_dirs:
            buckets = int(existing_dirs[0].removeprefix("buckets-"))
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        location = f"{path.rstrip('/')}/buckets-{self.buckets}"
        table_name = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        self._table = f"{database}.{table_name}" if database else table_name
        escaped_location = location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table}"
            " (digest BINARY, keep_no BIGINT, keep_hash BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )

    @classmethod
    def temporary(cls, spark: SparkSession, database: str = "") -> DigestIndex:
        """Create an empty index in the shared scratch space, for deduplicating a single corpus."""
        return cls(spark, new_scratch_path(spark, "digest-index"), database=database)

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, docs: DataFrame, instalments: int = 2) -> DataFrame:
        """Index the new texts in ``docs`` and return every row with its deduplication result.

        Adds ``keep_id`` (the canonical document for the text), ``group_size`` (the number of rows
        in ``docs`` with that text), ``kept`` and ``digest``. Previously indexed texts retain their
        canonical document. Among new duplicates, the one with the most code points is kept, with
        ties broken by smallest id. Only one copy of a duplicate row is kept. Null, empty and blank
        texts are all treated as equal.

        Digests are appended in ``instalments`` batches, longest texts first, so a failed job loses
        only one batch. The operation is idempotent: ingesting the same rows again leaves the index
        unchanged and returns the same results.
        """
        _, classes = self._classify(docs, instalments)
        wrapped_docs, flagged = flag_class_representatives(docs, classes)
        result_cols = {"keep_id": to_doc_id("keep_no")}
        result_cols |= {name: F.col(name) for name in ("group_size", "kept", "digest")}
        return wrapped_docs.restore(flagged, result_cols)

    def drop_duplicates(self, docs: DataFrame, instalments: int = 2) -> DataFrame:
        """Like :meth:`admit`, but return only the kept rows, unchanged."""
        return deduplicate_by_class(docs, *self._classify(docs, instalments))

    def _classify(
        self, docs: DataFrame, instalments: int
    ) -> tuple[DataFrame, DataFrame]:
        text = F.col("text")
        digests = select_key_and_text(docs).select(
            *DOC_KEY, F.length(text).alias("length"), text_digest(text).alias("digest")
        )
        digests = materialize(digests, "digests")
        for batch in _split_by_length(digests, instalments):
            self._append(self.unseen(_select_best_per_digest(batch)))
        group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = group_sizes.join(self.entries().hint("merge"), "digest")
        classes = salted_join(
            digests.drop("length").distinct(), groups, ["digest"], DOC_KEY
        )
        return digests, classes

    def _append(self, entries: DataFrame) -> None:
        """Add one sorted file to each bucket that has new entries."""
        entries.repartition(self.buckets, "digest").write.insertInto(self._table)


def _select_best_per_digest(digests: DataFrame) -> DataFrame:
    best = F.min(F.struct(-F.col("length"), *DOC_KEY)).alias("best")
    return (
        digests.groupBy("digest")
        .agg(best)
        .selectExpr("digest", "best.doc_no AS keep_no", "best.doc_hash AS keep_hash")
    )


def _split_by_length(digests: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the rows into similarly sized batches by length quantile, longest first."""
    quantiles = digests.approxQuantile(
        "length", [i / num_batches for i in range(num_batches)], 0.01
    )
    lower_bounds = sorted({0, *map(int, quantiles[1:])}, reverse=True)
    return [
        digests.filter((F.col("length") >= lower) & (F.col("length") < upper))
        for lower, upper in zip(lower_bounds, [2**31, *lower_bounds])
    ]
