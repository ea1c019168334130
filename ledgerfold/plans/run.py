"""The extraction run that follows each bill cycle.

1. Ingest changes from the invoice source, and park (exclude) non-invoice documents.
2. Assign sequence numbers to the group's extractions and register them as PENDING.
3. Book every unprocessed extraction: write the audit tables, then the results in the register.
   Rejected lines and changes to claimed invoices are stored with them.
4. Mark the group's invoices as claimed, including those of failed extractions.

An interrupted run can be restarted at any point: it resumes from the state in the store.
While a run is in progress, a concurrent run is rejected before it writes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators import (
    books,
    invoice_changes,
    invoices,
    journal,
    reconciliation,
    register,
)
from ledgerfold.operators.failures import FailureReason
from ledgerfold.operators.paged_books import filter_first_pages
from ledgerfold.operators.warning_log import warning_log
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.plans.line_scan import LineScan
from ledgerfold.runtime import checkpoint
from ledgerfold.settings import WAITING_GROUP, Mode, RunSettings
from ledgerfold.sources.run_store import (
    NoOpenRunError,
    Run,
    RunInProgressError,
    RunStore,
)
from ledgerfold.sources.schemas import AUDIT_SCHEMAS, LEDGER_SCHEMA
from ledgerfold.sources.tables import BillingTables

log = logging.getLogger(__name__)

_AUDIT_KEY = ("ext_group_id", "extraction_seq")

#: The amount column summed for each audit table's control total.
_CONTROL_TOTAL_COLUMNS = {
    "audit_revcode": "orig_revenue_mny",
    "audit_ratio": "region_mny",
    "audit_byregion": "post_general_mny",
    "audit_rev_disc": "discount_mny",
}


class InvalidSourceGroupError(ValueError):
    """Raised when the source group is not valid for the run mode."""


class Pause(str, Enum):
    """Points where a run can pause, e.g. to inspect its ledger before invoices are claimed."""

    AFTER_REGISTERING = "registering"
    AFTER_BOOKING = "booking"


@dataclass(frozen=True)
class RunReport:
    """Read-only view of one run's stored results."""

    store: RunStore
    group: int
    #: Distinguishes the run from earlier ones that got the same group ID and extracted nothing.
    number: int | None = None

    def extractions(self) -> DataFrame:
        """Return the register rows that the run processed, with their stored ledger totals."""
        return register.with_ledger_totals(
            self._processed(), self.audit_table("audit_byregion")
        )

    def audit_table(self, name: str) -> DataFrame:
        return self.store.audit_table(name).filter(F.col("ext_group_id") == self.group)

    def successful_ledger(self) -> DataFrame:
        """Return the cells to export to accounting, with their company, class and VAT date.

        Extractions are deduplicated by key: one left pending by an earlier run can duplicate
        another, and their amounts must be exported only once.
        """
        successful = self._processed().filter("status = 'SUCCESS'")
        latest_extractions = successful.groupBy(*EXTRACTION_KEY).agg(
            F.expr("max(extraction_seq) AS extraction_seq")
        )
        return self.audit_table("audit_byregion").join(
            latest_extractions, "extraction_seq"
        )

    def warnings(self) -> DataFrame:
        """Return the run's warnings, with each extraction's company, class and VAT date."""
        return self._with_extraction("warning_log")

    def rejected_lines(self) -> DataFrame:
        """Return the lines rejected for an invalid code, per extraction, bill and raw code."""
        return self._with_extraction("rejected_lines")

    def line_control(self) -> DataFrame:
        """Return one row of accepted and rejected line counts and amounts, even for an empty run.

        Lines are not double-counted when an extraction from an earlier run duplicates another.
        """
        metric_columns = AUDIT_SCHEMAS["line_control"].columns[1:]
        return self.audit_table("line_control").selectExpr(
            f"{self.group}L AS ext_group_id",
            *(f"if(count(*) = 0, 0, max({name})) AS {name}" for name in metric_columns),
        )

    def invoice_changes(self) -> DataFrame:
        """Return the claimed invoices that the run detected as edited, withdrawn or resent."""
        changes = self.store.invoice_changes().filter(
            F.col("ext_group_id") == self.group
        )
        if self.number is not None:
            changes = changes.filter(F.col("run_number") == self.number)
        return changes.drop("run_number")

    def journal(self) -> DataFrame:
        """Return a rerun's entries: reversals for the invalidated group, bookings for its own."""
        return self.audit_table("rerun_journal").selectExpr(
            "entry_kind",
            "extraction_seq",
            "entry_group_id AS ext_group_id",
            *LEDGER_SCHEMA.columns,
        )

    def failed(self) -> bool:
        """Return whether any extraction in the run failed."""
        return not self.audit_table("failure_log").isEmpty()

    def summary(self) -> DataFrame:
        return register.summarise_run(self.extractions(), self.failed())

    def control_totals(self) -> DataFrame:
        """Return the row count and total amount per audit table and extraction."""
        amounts = self._processed().selectExpr(
            "'audit_rev_ext'", *_AUDIT_KEY, "tot_revenue_mny"
        )
        for name, column in _CONTROL_TOTAL_COLUMNS.items():
            amounts = amounts.union(
                self.audit_table(name).selectExpr(f"'{name}'", *_AUDIT_KEY, column)
            )
        return (
            amounts.toDF("audit_table", *_AUDIT_KEY, "money")
            .groupBy("audit_table", "extraction_seq", "ext_group_id")
            .agg(F.expr("count(*) AS row_count"), F.expr("sum(money) AS money_mny"))
        )

    def _with_extraction(self, table_name: str) -> DataFrame:
        audit_df = self.audit_table(table_name)
        extractions = self._processed().select("extraction_seq", *EXTRACTION_KEY)
        return audit_df.join(extractions, "extraction_seq").select(
            "extraction_seq",
            "ext_group_id",
            *EXTRACTION_KEY,
            *audit_df.drop(*_AUDIT_KEY).columns,
        )

    def _processed(self) -> DataFrame:
        return self.store.register().filter(F.col("processed_group") == self.group)


class RunSteps:
    """The individual steps of an open run whose non-invoice documents are already parked."""

    def __init__(
        self, tables: BillingTables, store: RunStore, run: Run, paged: bool = False
    ) -> None:
        self._store = store
        self._run = run
        self._paged = paged
        self._plan = LedgerPlan(
            tables.replace(inv_summary=store.documents_for(run)), run.settings
        )
        self._changes = store.unreported_changes(run)

    @cached_property
    def _bills(self) -> DataFrame:
        """The run's bills, materialised so numbering and booking share one join and snapshot."""
        return self._plan.stored_bills(self._plan.source_documents())

    @cached_property
    def _lines(self) -> LineScan:
        return LineScan(self._plan, self._bills, self._watched_bills())

    def has_extractions(self) -> bool:
        return not self._bills.isEmpty()

    def has_work(self) -> bool:
        """Return whether there is anything to extract or reverse.

        A rerun must reverse the earlier booking even if all its invoices have been withdrawn.
        """
        if self.has_extractions():
            return True
        if self._run.settings.mode is Mode.NORMAL:
            return False
        tables_as_claimed = self._plan.tables.replace(
            inv_summary=self._store.documents()
        )
        return (
            not LedgerPlan(tables_as_claimed, self._run.settings)
            .source_bills()
            .isEmpty()
        )

    def report_changes(self) -> None:
        """Store changes to claimed invoices detected at ingestion, with the affected amounts."""
        if self._changes is None or self._changes.isEmpty():
            return
        extracted_bills = self._bills.join(
            self._plan.lookups.companies, "invoicing_co_id"
        )
        changes = invoice_changes.with_bill_amounts(
            self._changes, self._lines.watched_money(), extracted_bills
        )
        self._store.report_changes(self._run, changes)
        log.warning(
            "group %d: claimed invoices have changed; see its changes", self._run.group
        )

    def register_extractions(self) -> None:
        extractions = invoices.extraction_list(self._bills)
        run = self._run
        pending = register.assign_extraction_numbers(
            extractions, self._store.register(), run.settings.run_date, run.group
        )
        self._store.add_extractions(run, pending)

    def worklist(self) -> DataFrame:
        companies = self._plan.lookups.companies
        return register.worklist(self._store.register(), companies, self._run.group)

    def is_booked(self) -> bool:
        """Return whether all results are registered and, for a rerun, the old group is INVALID."""
        settings = self._run.settings
        incomplete_filter = "extraction_dat IS NULL"
        if settings.mode is Mode.ERROR:
            incomplete_filter += (
                f" OR ext_group_id = {settings.source_group} AND status != 'INVALID'"
            )
        return self._store.register().filter(incomplete_filter).isEmpty()

    def book(self) -> tuple[dict[str, DataFrame], DataFrame]:
        """Build the worklist's audit tables and results for ``RunStore.publish``.

        An extraction left pending by an earlier run is processed against this run's invoices. If
        it duplicates a new extraction, both get the same amounts under their own sequence numbers.
        """
        failures = F.expr(f"""
            if(invoicing_co_name IS NULL,
               array(struct(bigint(NULL) AS revenue_code_id, '{FailureReason.UNKNOWN_COMPANY}' AS reason)),
               failures)""")
        plan = self._plan
        lines = self._lines
        group_col = F.lit(self._run.group).cast("bigint")
        books_df = (plan.paged_books if self._paged else plan.fitted_books)(
            lines.slices()
        )
        # Book rows are few but very large. The hint keeps Spark from broadcasting them.
        numbered_books = checkpoint(
            self.worklist()
            .hint("shuffle_hash")
            .join(books_df, list(EXTRACTION_KEY), "left")
            .withColumn("ext_group_id", group_col)
            .withColumn("failures", failures)
        )
        first_pages = filter_first_pages(numbered_books)
        log.info("group %d: %s", self._run.group, lines.totals)
        audit_tables = {
            "audit_revcode": books.entries(numbered_books, "codes", _AUDIT_KEY),
            "audit_ratio": books.entries(numbered_books, "weights", _AUDIT_KEY),
            "audit_byregion": reconciliation.ledger(numbered_books, _AUDIT_KEY),
            "audit_rev_disc": books.build_discount_trail(numbered_books, _AUDIT_KEY),
            "failure_log": books.failure_log(numbered_books, _AUDIT_KEY),
            "warning_log": warning_log(numbered_books, _AUDIT_KEY),
            "rejected_lines": lines.rejected().join(
                first_pages[[*_AUDIT_KEY, *EXTRACTION_KEY]], [*EXTRACTION_KEY]
            ),
            "line_control": lines.control_row().withColumn("ext_group_id", group_col),
        }
        results = reconciliation.results(first_pages, ("extraction_seq",))
        results = results.select("extraction_seq", "status", "tot_revenue_mny")
        if self._run.settings.mode is Mode.ERROR:
            audit_tables["rerun_journal"] = self._journal(
                results, audit_tables["audit_byregion"]
            )
        return audit_tables, results

    def _watched_bills(self) -> DataFrame | None:
        if self._changes is None:
            return None
        return self._changes.withColumnRenamed("bill_sequence", "bill_seq")

    def _journal(self, results: DataFrame, ledger: DataFrame) -> DataFrame:
        """Build a rerun's reversal and booking entries.

        Reversals come from the stored ledger because the configuration may have changed since.
        """
        group_col = F.col("ext_group_id")
        source_group = self._run.settings.source_group
        replaced_extractions = self._store.register().filter(group_col == source_group)
        stored_ledger = self._store.audit_table("audit_byregion").filter(
            group_col >= source_group
        )
        entries = journal.build_reversal_entries(
            replaced_extractions, stored_ledger
        ).union(
            journal.build_booking_entries(
                self.worklist().join(results, "extraction_seq"), ledger
            )
        )
        return entries.withColumn("ext_group_id", F.lit(self._run.group).cast("bigint"))


def begin_or_resume_run(
    tables: BillingTables, store: RunStore, settings: RunSettings
) -> Run:
    """Resume the store's open run or begin a new one, and park its non-invoice documents."""
    if settings.mode is Mode.NORMAL and settings.source_group != WAITING_GROUP:
        raise InvalidSourceGroupError(
            "a normal run takes waiting invoices only; others would count twice"
        )
    if settings.mode is Mode.ERROR and settings.source_group <= WAITING_GROUP:
        raise InvalidSourceGroupError("an error run needs the group of an earlier run")
    tables.verify()
    run = store.open_run()
    if run is None:
        store.take_up(tables["inv_summary"], settings)
        run = store.begin(settings)
        log.info("group %d: begun with %s", run.group, settings)
    elif run.settings.to_json() == settings.to_json():
        log.info("group %d: resumed", run.group)
    else:
        raise RunInProgressError(
            f"group {run.group} is still open, with {run.settings}"
        )
    store.park(run)
    return run


def run_extraction(
    tables: BillingTables,
    store: RunStore,
    settings: RunSettings,
    pause: Pause | None = None,
    paged: bool = False,
) -> RunReport:
    """Extract the source group's invoices, resuming an interrupted run if there is one.

    Invoices and the register are read from ``store``, which first ingests new invoices from
    ``tables``. With nothing to extract, the run only parks non-invoice documents: earlier pending
    extractions stay pending and no group is invalidated. An extraction whose cells and shares may
    not fit in one row is split into pages, which takes more steps but gives the same result.
    ``paged`` forces paging for every extraction.
    """
    with store.writing(), LedgerPlan(tables, settings).sized_tasks():
        run = begin_or_resume_run(tables, store, settings)
        report = RunReport(store, run.group, run.number)
        steps = RunSteps(tables, store, run, paged)
        if steps.has_work():
            steps.register_extractions()
            log.info("group %d: extractions registered", run.group)
            if pause is Pause.AFTER_REGISTERING:
                return report
            if not steps.is_booked():
                store.publish(run, *steps.book())
            steps.report_changes()
            log.info("group %d: extractions booked", run.group)
            if pause is Pause.AFTER_BOOKING:
                return report
            store.claim(run)
        else:
            steps.report_changes()
        store.finish(run)
    if report.failed():
        log.warning(
            "group %d: finished with failed extractions; see its failure log", run.group
        )
    else:
        log.info("group %d: finished", run.group)
    return report


def resume_extraction(
    tables: BillingTables,
    store: RunStore,
    pause: Pause | None = None,
    paged: bool = False,
) -> RunReport:
    """Resume the store's open run with its original settings."""
    with store.writing():
        run = store.open_run()
        if run is None:
            raise NoOpenRunError("the store has no open run")
        return run_extraction(tables, store, run.settings, pause, paged)
