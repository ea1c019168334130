"""Persistent run state: invoice groups, the register and the audit tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import partial, wraps
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import invoice_changes, invoices, register
from ledgerfold.runtime import run_concurrently
from ledgerfold.settings import WAITING_GROUP, Mode, RunSettings
from ledgerfold.sources.folders import Journal
from ledgerfold.sources.invoice_intake import DOCUMENT_SCHEMA, InvoiceIngestor
from ledgerfold.sources.lease import WriterLease
from ledgerfold.sources.schemas import (
    AUDIT_SCHEMAS,
    INVOICE_CHANGE_SCHEMA,
    REGISTER_SCHEMA,
    SOURCE_SCHEMAS,
)
from ledgerfold.sources.stored_table import StoredTable
from ledgerfold.sources.tables import BillingTables


@dataclass(frozen=True)
class Run:
    """A run's group ID, initial settings and sequence number within the store."""

    group: int
    settings: RunSettings
    number: int | None = None


class RunInProgressError(RuntimeError):
    """The store has an interrupted run that must be finished first."""


class NoOpenRunError(LookupError):
    """The store has no interrupted run to resume."""


class UnknownRunError(LookupError):
    """The requested run does not exist in the store."""


class PeriodClosedError(ValueError):
    """The run date falls in a closed accounting period."""


def _raise_unknown_run(name: str) -> DataFrame:
    raise UnknownRunError("no run has registered anything in this store")


_UNAVAILABLE_SOURCE_TABLES = BillingTables(_raise_unknown_run)


class RunStore(Protocol):
    """Storage interface for runs. Every write is safe to retry after an interruption."""

    def writing(self, take_over: bool = False) -> AbstractContextManager:
        """Hold the exclusive write lease for a ``with`` block, or raise ``LeaseHeldError``."""

    def open_run(self) -> Run | None:
        """Return the run that has started but not finished, if any."""

    def run_of(self, group_id: int) -> Run | None:
        """Return the run that was assigned this group ID, if it exists in this store."""

    def take_up(self, source_df: DataFrame, settings: RunSettings) -> None:
        """Ingest new rows from the invoice source before a run begins."""

    def begin(self, settings: RunSettings) -> Run:
        """Allocate a new group ID and mark the run as open."""

    def finish(self, run: Run) -> None:
        """Mark the run as finished."""

    def documents(self) -> DataFrame:
        """Return the invoice table with its current group assignments."""

    def documents_for(self, run: Run) -> DataFrame:
        """Return a superset of the run's documents, excluding any that it must not extract."""

    def unreported_changes(self, run: Run) -> DataFrame | None:
        """Return the changed versions of claimed invoices that the run has yet to report, if any."""

    def report_changes(self, run: Run, changes_df: DataFrame) -> None:
        """Persist the changes and their amounts, tagged with the run's metadata."""

    def invoice_changes(self) -> DataFrame:
        """Return the invoice changes reported by all runs."""

    def register(self) -> DataFrame:
        """Return the register for all runs."""

    def audit_table(self, name: str) -> DataFrame:
        """Return one of the tables in ``AUDIT_SCHEMAS``, with rows from all runs."""

    def park(self, run: Run) -> None:
        """Park the source group's non-invoice documents."""

    def add_extractions(self, run: Run, pending_df: DataFrame) -> None:
        """Atomically append the run's rows to the register, unless already appended."""

    def publish(
        self, run: Run, audit_dfs: Mapping[str, DataFrame], results_df: DataFrame
    ) -> None:
        """Overwrite the run's audit rows, then record its results in the register."""

    def claim(self, run: Run) -> None:
        """Move the source group's invoices to the run's group."""


def _with_write_lease(method: Callable) -> Callable:
    @wraps(method)
    def wrapper(store: FolderStore, *args, **kwargs):
        with store.writing():
            return method(store, *args, **kwargs)

    return wrapper


class FolderStore:
    """A :class:`RunStore` backed by a directory accessible to all executors.

    A new store is seeded with the invoices and register in ``origin``, which it never modifies.
    From then on, its own copies are the source of truth. Every normal run ingests new rows from
    the invoice source; documents from other sources are added through :meth:`receive`. Invoices
    are partitioned by group, so a run rewrites its source group without rewriting history. After
    its first run, a store can be opened without ``origin``.

    Every write holds the store's ``lease``, which by default is kept in the store's directory.
    Reads do not require a lease.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin: BillingTables = _UNAVAILABLE_SOURCE_TABLES,
        lease: WriterLease | None = None,
    ) -> None:
        self._spark = spark
        self._origin = origin
        self._lease = lease or WriterLease(spark, f"{path}/lease")
        fence = self._lease.confirm
        make_table = partial(StoredTable, spark, fence=fence)
        self._log = Journal(spark, f"{path}/runs", fence)
        self._closings = Journal(spark, f"{path}/closings", fence)
        self._intake = InvoiceIngestor(spark, path, fence)
        self._documents = self._intake.documents
        self._changes = make_table(
            f"{path}/invoice_changes", INVOICE_CHANGE_SCHEMA, "run_number"
        )
        self._register = make_table(f"{path}/audit_rev_ext", REGISTER_SCHEMA)
        self._audit = {
            name: make_table(f"{path}/{name}", schema, "ext_group_id")
            for name, schema in AUDIT_SCHEMAS.items()
        }

    def writing(self, take_over: bool = False) -> AbstractContextManager[int]:
        return self._lease.held(take_over)

    def open_run(self) -> Run | None:
        entry = self._log.last()
        return (
            None
            if entry is None or entry["event"] == "finished"
            else _parse_run_entry(entry)
        )

    def run_of(self, group_id: int) -> Run | None:
        entry = self._log.find(f"{group_id}-begun")
        return entry and _parse_run_entry(entry)

    def source_differences(self, source_df: DataFrame) -> DataFrame:
        """Return changes in the invoice source since the last ingestion, without persisting them."""
        return self._intake.differences(source_df)

    @_with_write_lease
    def take_up(self, source_df: DataFrame, settings: RunSettings) -> None:
        self._refuse_closed(settings.run_date)
        if settings.mode is Mode.NORMAL or not self._documents.exists():
            self._intake.take_up(source_df, settings, self._next_run_number())
        else:
            self._intake.complete()

    @_with_write_lease
    def begin(self, settings: RunSettings) -> Run:
        self._refuse_closed(settings.run_date)
        if self.open_run() is not None:
            raise RunInProgressError("another run has begun in this store")
        group_id = register.get_next_group_id(self.documents(), self.register())
        run = Run(group_id, settings, self._next_run_number())
        self._note("begun", run)
        return run

    def finish(self, run: Run) -> None:
        self._note("finished", run)

    def documents(self) -> DataFrame:
        if self._documents.exists():
            return self._documents.read().select(*DOCUMENT_SCHEMA.columns)
        return self._origin["inv_summary"]

    def documents_for(self, run: Run) -> DataFrame:
        """Return the run's documents. Reruns reflect ingested source updates and deletions."""
        if run.settings.mode is Mode.ERROR and self._documents.exists():
            return self.standing_documents([run.settings.source_group])
        return self.documents()

    def standing_documents(self, group_ids: Sequence[int]) -> DataFrame:
        """Return the documents of the given claimed groups as of the latest source snapshot."""
        return self._intake.standing(group_ids)

    def current_tables(self, group_id: int = WAITING_GROUP) -> BillingTables:
        """Preview the input tables for a group's next run, without persisting anything."""
        new_df = invoice_changes.get_rows_to_insert(
            self.source_differences(self._origin["inv_summary"])
        )
        documents_df = self._documents.read().select(*DOCUMENT_SCHEMA.columns)
        documents_df = documents_df.union(new_df.select(*DOCUMENT_SCHEMA.columns))
        if group_id != WAITING_GROUP and self._documents.exists():
            other_groups_df = documents_df.filter(
                ~F.col("ext_group_id").eqNullSafe(group_id)
            )
            documents_df = other_groups_df.union(self.standing_documents([group_id]))
        return self._origin.replace(
            inv_summary=documents_df,
            audit_rev_ext=self.register().select(
                *SOURCE_SCHEMAS["audit_rev_ext"].columns
            ),
        )

    def received_documents(self) -> DataFrame:
        """Return the stored documents with ``received_dat``, the date of the ingesting run."""
        return self._documents.read().select(*DOCUMENT_SCHEMA.columns, "received_dat")

    def unreported_changes(self, run: Run) -> DataFrame | None:
        if run.number is None or self._changes.has_applied(f"run-{run.number}"):
            return None
        return self._intake.changed_versions(run.number)

    @_with_write_lease
    def report_changes(self, run: Run, changes_df: DataFrame) -> None:
        run_columns = {
            "run_number": F.lit(run.number),
            "ext_group_id": F.lit(run.group).cast("bigint"),
            "found_dat": F.lit(run.settings.run_date),
        }
        self._changes.append(
            changes_df.withColumns(run_columns), label=f"run-{run.number}"
        )

    def invoice_changes(self) -> DataFrame:
        return self._changes.read()

    def register(self) -> DataFrame:
        if self._register.exists():
            return self._register.read()
        return register.conform_to_register_schema(self._origin["audit_rev_ext"])

    def audit_table(self, name: str) -> DataFrame:
        return self._audit[name].read()

    def closing_dates(self) -> list[date]:
        """Return the end dates of the closed accounting periods."""
        return [
            date.fromisoformat(iso_date) for iso_date in self._closings.last() or ()
        ]

    @_with_write_lease
    def close_period(self, period_end: date) -> None:
        """Close the period, rejecting any subsequent run dated on or before ``period_end``."""
        if self.open_run() is not None:
            raise RunInProgressError("the open run could still book into this period")
        if period_end not in self.closing_dates():
            self._refuse_closed(period_end)
            iso_dates = [day.isoformat() for day in (*self.closing_dates(), period_end)]
            self._closings.add(iso_dates[-1], iso_dates, after=len(iso_dates) - 1)

    @_with_write_lease
    def receive(self, delivery_id: str, documents_df: DataFrame) -> None:
        """Add newly loaded documents. Duplicate deliveries are ignored."""
        if self.open_run() is not None:
            raise RunInProgressError(
                "the open run would claim these invoices without booking them"
            )
        self._intake.deliver(
            delivery_id, documents_df, lambda: self._origin["inv_summary"]
        )

    @_with_write_lease
    def park(self, run: Run) -> None:
        source_group = run.settings.source_group
        documents_df = self._documents.read([source_group])
        if not documents_df.filter(f"NOT ({invoices.IS_INVOICE})").isEmpty():
            parked_df = invoices.park_non_invoices(documents_df, source_group)
            self._documents.replace_partitions([source_group], parked_df)

    @_with_write_lease
    def add_extractions(self, run: Run, pending_df: DataFrame) -> None:
        if not self._register.exists():
            pending_df = self.register().unionByName(pending_df)
        self._register.append(pending_df, label=f"pending-{run.group}")

    @_with_write_lease
    def publish(
        self, run: Run, audit_dfs: Mapping[str, DataFrame], results_df: DataFrame
    ) -> None:
        write_tasks = [
            partial(self._audit[name].replace_partitions, [run.group], df)
            for name, df in audit_dfs.items()
        ]
        run_concurrently(self._spark, write_tasks)
        settings = run.settings
        updated_df = register.record_results(
            self.register(), results_df, settings.run_date, run.group
        )
        if settings.mode is Mode.ERROR:
            updated_df = register.invalidate_group(
                updated_df, settings.source_group, settings.run_date
            )
        self._register.replace(updated_df)

    @_with_write_lease
    def claim(self, run: Run) -> None:
        source_group = run.settings.source_group
        claimed_df = invoices.claim_invoices(
            self._documents.read([source_group]), source_group, run.group
        )
        self._documents.replace_partitions([source_group], claimed_df)

    def _next_run_number(self) -> int:
        return self._log.size() // 2 + 1

    def _refuse_closed(self, day: date) -> None:
        if period_ends := [
            end_date for end_date in self.closing_dates() if end_date >= day
        ]:
            raise PeriodClosedError(
                f"{day} lies in the period that was closed on {period_ends[0]}"
            )

    def _note(self, event: str, run: Run) -> None:
        entry = {"event": event, "group": run.group, "settings": run.settings.to_json()}
        with self.writing() as fencing_token:
            entry |= {"number": run.number, "fence": fencing_token}
            self._log.add(f"{run.group}-{event}", entry, after=self._log.size())


def _parse_run_entry(entry: Mapping) -> Run:
    return Run(
        entry["group"], RunSettings.from_json(entry["settings"]), entry.get("number")
    )
