"""Incremental ingestion from a live invoice source with no change tracking or claim write-back.

The store keeps a digest for each bucket of the last source snapshot. Rows are bucketed by load
date and, in large stores, by a hash of the bill key. Each ingestion scans the full source to
recompute the digests, then diffs rows only in mismatched buckets. New invoices fall in the last
few days, an update affects only its own bucket, and an unchanged source shuffles no invoices.

Stored rows are never deleted. Source deletions are recorded separately, so each change is detected
once and a row that reappears is not duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.operators import digests, invoice_changes
from ledgerfold.operators.bloom import bloom_semi_join, bloom_anti_join
from ledgerfold.operators.invoices import park_non_invoices
from ledgerfold.runtime import run_concurrently, materialise_as_parquet
from ledgerfold.settings import WAITING_GROUP, RunSettings
from ledgerfold.sources.folders import Journal
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

#: Each day gets one hash bucket per this many stored documents, up to ``MAX_BUCKETS_PER_DAY``.
DOCUMENTS_PER_SHARE = 100_000
MAX_BUCKETS_PER_DAY = 4096

DOCUMENT_SCHEMA = SOURCE_SCHEMAS["inv_summary"]
#: ``received_group`` preserves a document's original group for matching against the source.
#: ``delivered`` flags documents that were ingested from outside the source.
_RECEIVED_SCHEMA = TableSchema(
    f"{DOCUMENT_SCHEMA.ddl}, received_group bigint, received_dat date, delivered boolean"
)
_DIFF_SCHEMA = TableSchema(
    f"{DOCUMENT_SCHEMA.ddl}, row_change bigint, new_rows bigint, claimed_group bigint, change_kind string"
)
_MICROS_PER_DAY = 86_400_000_000


class InvoiceIngestor:
    """Maintains the ``documents`` table and its change detection state under ``path``.

    Each ingestion first persists its diff and records it in a write-ahead journal. The diff is then
    applied idempotently to each table, so the next ingestion can complete an interrupted one.
    """

    def __init__(
        self, spark: SparkSession, path: str, fence: Callable[[], None]
    ) -> None:
        self._spark = spark
        self._path = path
        self._table = partial(StoredTable, spark, fence=fence)
        self._journal = Journal(spark, f"{path}/intakes", fence)
        self._latest = self._table(f"{path}/latest_intake", _DIFF_SCHEMA)
        changes_schema = TableSchema(f"{_DIFF_SCHEMA.ddl}, run_number int")
        self._changes = self._table(
            f"{path}/source_changes", changes_schema, "run_number"
        )
        self.documents = self._table(
            f"{path}/inv_summary", _RECEIVED_SCHEMA, "ext_group_id"
        )

    def take_up(
        self, source: DataFrame, settings: RunSettings, run_number: int
    ) -> None:
        """Ingest new source rows and record all other changes under ``run_number``."""
        if not self.documents.exists():
            # Park non-invoices on ingestion so that the run does not have to rewrite the group.
            df = _with_ingest_metadata(_with_received_group(source), settings.run_date)
            self.documents.append(park_non_invoices(df, settings.source_group))
            return
        self.complete()
        buckets_per_day = self._shares()
        if not self._digests(buckets_per_day).exists():
            self._digests(buckets_per_day).replace(self._known_digests(buckets_per_day))
        diff = self._compared(source, buckets_per_day)
        if diff is not None:
            self._latest.replace(diff)
            offset = self._journal.size()
            entry = {
                "label": f"intake-{offset}",
                "shares": buckets_per_day,
                "run_number": run_number,
            }
            self._journal.add(
                "begun", entry | {"date": str(settings.run_date)}, after=offset
            )
            self.complete()

    def complete(self) -> None:
        """Apply the latest ingestion to all tables if it is still pending."""
        entry = self._journal.last()
        if not entry:
            return
        diff = self._latest.read()
        digest_table = self._digests(entry["shares"])
        inserts = _with_ingest_metadata(
            invoice_changes.get_rows_to_insert(diff), entry["date"]
        )
        changes = diff.filter("row_change != new_rows OR change_kind IS NOT NULL")
        digest_deltas = _compute_document_digests(diff, entry["shares"], "row_change")
        writes = {
            self.documents.append: park_non_invoices(inserts, WAITING_GROUP),
            self._changes.append: changes.withColumn(
                "run_number", F.lit(entry["run_number"])
            ),
            digest_table.replace: digests.merge_digests(
                digest_table.read(), digest_deltas
            ),
        }
        run_concurrently(
            self._spark, (partial(*write, entry["label"]) for write in writes.items())
        )
        self._journal.add("completed", {}, after=self._journal.size())

    def deliver(
        self,
        delivery_id: str,
        documents: DataFrame,
        read_source: Callable[[], DataFrame],
    ) -> None:
        """Append external documents once per ``delivery_id``; seed a new store from the source."""
        df = _with_ingest_metadata(
            _with_received_group(documents), None, delivered=True
        )
        if not self.documents.exists():
            df = df.union(
                _with_ingest_metadata(_with_received_group(read_source()), None)
            )
        self.complete()
        self.documents.append(df, label=delivery_id)

    def differences(self, source: DataFrame) -> DataFrame:
        """Return the distinct rows whose count in the source has changed, without ingesting them.

        ``row_change`` is the count delta and ``new_rows`` is the number of copies not yet stored.
        """
        diff = self._compared(source, self._shares())
        return (self._latest.read([]) if diff is None else diff).select(
            *_DIFF_SCHEMA.columns
        )

    def changed_versions(self, run_number: int) -> DataFrame | None:
        """Return a run's changes to claimed invoices, or None if it recorded no source changes."""
        if not self._changes.folders([run_number]):
            return None
        return invoice_changes.changed_versions(self._changes.read([run_number]))

    def standing(self, groups: Sequence[int]) -> DataFrame:
        """Return documents in the claimed groups, except those replaced or deleted upstream."""
        df = self.documents.read(groups).select(*DOCUMENT_SCHEMA.columns)
        if not self._changes.folders():
            return df
        deleted = materialise_as_parquet(
            self._gone().filter(F.col("ext_group_id").isin(list(groups))), "gone"
        )
        join_args = df, deleted, DOCUMENT_SCHEMA.columns, deleted.count()
        return bloom_anti_join(*join_args).union(
            bloom_semi_join(*join_args).exceptAll(deleted)
        )

    def _compared(self, source: DataFrame, buckets_per_day: int) -> DataFrame | None:
        new_digests = _compute_document_digests(source, buckets_per_day)
        old_digests = self._known_digests(buckets_per_day)
        changed_buckets = materialise_as_parquet(
            digests.find_mismatched_buckets(new_digests, old_digests), "changed-buckets"
        )
        changed_count, min_bucket = changed_buckets.selectExpr(
            "count(*)", "min(bucket)"
        ).first()
        log.info("%d buckets of the invoice source have changed", changed_count)
        if not changed_count:
            return None
        current = source.selectExpr(
            *DOCUMENT_SCHEMA.columns, "1L AS row_change", "1L AS unstored"
        )
        previous = self._known().selectExpr(*DOCUMENT_SCHEMA.columns, "-seen", "-held")
        date_filter = f"loaded_dtm >= timestamp_micros({min_bucket // buckets_per_day * _MICROS_PER_DAY}L)"
        combined = current.union(previous).filter(
            f"loaded_dtm IS NULL OR {date_filter}"
        )
        diff = (
            bloom_semi_join(
                combined.withColumn("bucket", _compute_bucket_id(buckets_per_day)),
                changed_buckets,
                ["bucket"],
                changed_count,
            )
            .groupBy(*DOCUMENT_SCHEMA.columns)
            .agg(
                F.expr("sum(row_change) AS row_change"),
                F.expr("greatest(sum(unstored), 0) AS new_rows"),
            )
            .filter("row_change != 0")
        )
        diff = materialise_as_parquet(diff, "differences")
        return invoice_changes.with_change_kind(diff, self.documents.read())

    def _known(self) -> DataFrame:
        """Return known rows with their original source values.

        Per distinct row, ``held`` sums to its stored count and ``seen`` to its last source count.
        """
        for folder in self.documents.folders()[:1]:
            # Without this column every claimed invoice would look new and be booked again.
            stored_schema = self._spark.read.parquet(folder).schema
            TableSchema("received_group bigint").verify(
                self.documents.path, stored_schema
            )
        received = self.documents.read().withColumn(
            "ext_group_id", F.col("received_group")
        )
        count_exprs = ("if(delivered, 0L, 1L) AS seen", "1L AS held")
        return received.selectExpr(*DOCUMENT_SCHEMA.columns, *count_exprs).union(
            self._changes.read().selectExpr(
                *DOCUMENT_SCHEMA.columns, "row_change - new_rows", "0L"
            )
        )

    def _known_digests(self, buckets_per_day: int) -> DataFrame:
        digest_table = self._digests(buckets_per_day)
        return (
            digest_table.read()
            if digest_table.exists()
            else _compute_document_digests(self._known(), buckets_per_day, "seen")
        )

    def _digests(self, buckets_per_day: int) -> StoredTable:
        return self._table(
            f"{self._path}/source_digests/{buckets_per_day}",
            TableSchema(digests.DIGEST_DDL),
        )

    def _shares(self) -> int:
        """Return the number of buckets per day, which doubles as the store doubles in size.

        When it changes, the digests are rebuilt from the store.
        """
        target_buckets = self.documents.read().count() // DOCUMENTS_PER_SHARE
        return min(MAX_BUCKETS_PER_DAY, 1 << target_buckets.bit_length())

    def _gone(self) -> DataFrame:
        """Return stored rows deleted upstream, picking the latest-claimed duplicates first."""
        document_struct = F.struct(*DOCUMENT_SCHEMA.columns).alias("document")
        missing = (
            self._changes.read()
            .groupBy(document_struct)
            .agg(F.expr("sum(new_rows - row_change) AS missing"))
            .filter("missing > 0")
        )
        missing = materialise_as_parquet(missing, "missing-documents")
        stored = (
            self.documents.read()
            .filter("delivered IS NOT TRUE")
            .withColumns(
                {
                    "group": F.col("ext_group_id"),
                    "ext_group_id": F.col("received_group"),
                }
            )
            .select("group", document_struct)
        )
        latest_first_window = Window.partitionBy("document").orderBy(F.desc("group"))
        deleted = (
            bloom_semi_join(stored, missing, ["document"], missing.count())
            .groupBy("document", "group")
            .count()
            .join(missing, "document")
            .withColumn(
                "surplus", F.sum("count").over(latest_first_window) - F.col("missing")
            )
            .selectExpr("document.*", "group", "count - greatest(surplus, 0) AS gone")
            .withColumn("ext_group_id", F.col("group"))
        )
        return invoice_changes.replicate_rows(deleted, "gone").select(
            *DOCUMENT_SCHEMA.columns
        )


def _compute_bucket_id(buckets_per_day: int) -> Column:
    micros = "nvl(unix_micros(loaded_dtm), 0)"
    day = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    return F.expr(
        f"{day} * {buckets_per_day} + pmod(xxhash64(account_num, bill_sequence), {buckets_per_day})"
    )


def _compute_document_digests(
    documents: DataFrame, buckets_per_day: int, weight_expr: str = "1"
) -> DataFrame:
    bucketed = documents.withColumn("bucket", _compute_bucket_id(buckets_per_day))
    return digests.compute_bucket_digests(
        bucketed, DOCUMENT_SCHEMA.columns, weight_expr
    )


def _with_received_group(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        *DOCUMENT_SCHEMA.columns, "ext_group_id AS received_group"
    )


def _with_ingest_metadata(
    df: DataFrame, run_date: date | str | None, delivered: bool = False
) -> DataFrame:
    metadata_columns = {
        "received_dat": F.lit(run_date).cast("date"),
        "delivered": F.lit(delivered),
    }
    return df.withColumns(metadata_columns)
