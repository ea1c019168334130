"""End-to-end runs, each using a new store in the shared folder. Source tables are not modified."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_midnight
from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators.register import get_last_failed_group, with_ledger_totals
from ledgerfold.plans.cycles import run_cycles
from ledgerfold.plans.run import (
    Pause,
    RunReport,
    RunSteps,
    begin_or_resume_run,
    resume_extraction,
    run_extraction,
)
from ledgerfold.queries.common import YEAR_END_RUN, Source, resolve_plan
from ledgerfold.reports.period_close import period_close
from ledgerfold.reports.tie_out import tie_out
from ledgerfold.runtime import new_scratch_path
from ledgerfold.settings import CLASSES_WITHOUT_INTERIM, Mode, RunSettings
from ledgerfold.sources.line_archive import LineArchive
from ledgerfold.sources.run_store import FolderStore, RunStore
from ledgerfold.sources.tables import BillingTables

#: The date failed extractions are rerun before year-end close, and the mid-year cycle dates.
RERUN_DATE = date(2024, 12, 30)
CYCLE_DATES = (date(2024, 7, 1), date(2024, 10, 1), YEAR_END_RUN.run_date)

#: The date of the first cycle's repair run, and the surrounding quarter ends.
REPAIR_DATE = date(2025, 1, 13)
CLOSING_DATES = (date(2024, 9, 30), date(2024, 12, 31), date(2025, 3, 31))

#: Maps each configuration table to its repaired version, stored alongside the original.
REPAIRED_TABLES = {
    name: f"{name}_mended" for name in ("rev_criteria", "region_map", "discount_rules")
}

RESULT_COLUMNS = (
    "extraction_seq",
    "ext_group_id",
    *EXTRACTION_KEY,
    "extraction_dat",
    "status",
    "tot_revenue_mny",
    "cell_count",
    "allocated_mny",
)


def revenue_extraction_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run in normal mode and return the processed extractions from the store."""
    report = run_extraction(*_prepare_run(spark, source))
    return report.extractions().select(*RESULT_COLUMNS)


def revenue_extraction_without_interim(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Run in normal mode with bill classes that exclude interim bills."""
    tables, store, settings = _prepare_run(spark, source)
    report = run_extraction(
        tables, store, replace(settings, bill_classes=CLASSES_WITHOUT_INTERIM)
    )
    return report.extractions().select(*RESULT_COLUMNS)


def revenue_extraction_rerun(spark: SparkSession, source: Source) -> DataFrame:
    """Rerun the last failed group in error mode and return the full register."""
    tables, store, _ = _prepare_run(spark, source)
    return _rerun_last_failure(tables, store)


def archived_lines_rerun(spark: SparkSession, source: Source) -> DataFrame:
    """Rerun the last failed group on lines partitioned by bill month, pruning unrelated months."""
    tables, store, _ = _prepare_run(spark, source)
    archive = LineArchive(spark, new_scratch_path(spark, "archive"))
    archive.file("history", tables["billdetails"], tables["billsummary"])
    return _rerun_last_failure(archive.serving(tables), store)


def revenue_extraction_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Pause and resume a run twice, follow it with a no-op run, and return the full register."""
    tables, store, settings = _prepare_run(spark, source)
    run_extraction(tables, store, settings, Pause.AFTER_REGISTERING)
    if store.open_run() is not None:
        resume_extraction(tables, store, Pause.AFTER_BOOKING)
        resume_extraction(tables, store)
    run_extraction(tables, store, settings)
    return _read_register_with_totals(store).select(*RESULT_COLUMNS)


def successive_cycle_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Process invoices incrementally over three cycles and return the processed extractions."""
    store = _run_all_cycles(spark, source)
    return (
        _read_register_with_totals(store)
        .filter("processed_group IS NOT NULL")
        .select(*RESULT_COLUMNS)
    )


def stored_run_tie_out(spark: SparkSession, source: Source) -> DataFrame:
    """Run the three cycles and reconcile billed to booked revenue for each."""
    return tie_out(_run_all_cycles(spark, source))


def pending_invoice_intake(spark: SparkSession, source: Source) -> DataFrame:
    """Return changes to the invoice source since it was ingested for the second cycle."""
    tables, store, _ = _prepare_run(spark, source)
    documents = tables["inv_summary"]
    run_date = CYCLE_DATES[1]
    loaded = documents.filter(F.col("loaded_dtm") < utc_midnight(run_date))
    store.take_up(loaded, RunSettings(run_date))
    return store.source_differences(documents)


def regional_period_close(spark: SparkSession, source: Source) -> DataFrame:
    """Run all cycles, repair the first, and return the quarterly revenue roll-forward by region."""
    tables = resolve_plan(spark, source).tables
    store = _run_all_cycles(spark, source)
    first_cycle = store.register().filter(F.col("extraction_dat") == CYCLE_DATES[0])
    group = first_cycle.agg(F.max("processed_group")).first()[0]
    if group is not None:
        repair_settings = RunSettings(REPAIR_DATE, Mode.ERROR, source_group=group)
        run_extraction(tables.stored_as(REPAIRED_TABLES), store, repair_settings)
    return period_close(store, CLOSING_DATES)


def rerun_after_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Run once, rerun with the repaired configuration, and return the accounting journal."""
    tables, store, settings = _prepare_run(spark, source)
    initial_report = run_extraction(tables, store, settings)
    rerun_settings = replace(
        settings, mode=Mode.ERROR, source_group=initial_report.group
    )
    return run_extraction(
        tables.stored_as(REPAIRED_TABLES), store, rerun_settings
    ).journal()


def run_warnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-fatal warnings stored by a normal run."""
    return run_extraction(*_prepare_run(spark, source)).warnings()


def run_line_control(spark: SparkSession, source: Source) -> DataFrame:
    """Return accepted and rejected line counts and amounts observed during a normal run's scan."""
    return run_extraction(*_prepare_run(spark, source)).line_control()


def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise a normal run's extractions and amounts by company and status."""
    return run_extraction(*_prepare_run(spark, source)).summary()


def extraction_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Number and register new extractions, and return them with any carried-over extractions."""
    tables, store, settings = _prepare_run(spark, source)
    steps = RunSteps(tables, store, store.begin(settings))
    if not steps.has_extractions():
        return steps.worklist().filter("false")
    steps.register_extractions()
    return steps.worklist()


def audit_tables_publish(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the audit tables twice to exercise idempotency and return their control totals."""
    tables, store, settings = _prepare_run(spark, source)
    run = store.begin(settings)
    steps = RunSteps(tables, store, run)
    if steps.has_extractions():
        steps.register_extractions()
        audit, results = steps.book()
        store.publish(run, audit, results)
        store.publish(run, audit, results)
    return RunReport(store, run.group).control_totals()


def invoice_group_update(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice table after the run claims invoices and parks non-invoice documents."""
    tables, store, settings = _prepare_run(spark, source)
    run = begin_or_resume_run(tables, store, settings)
    if RunSteps(tables, store, run).has_extractions():
        store.claim(run)
    return store.documents()


def _prepare_run(
    spark: SparkSession, source: Source
) -> tuple[BillingTables, FolderStore, RunSettings]:
    plan = resolve_plan(spark, source)
    return (
        plan.tables,
        FolderStore(spark, new_scratch_path(spark, "run"), plan.tables),
        plan.settings,
    )


def _run_all_cycles(spark: SparkSession, source: Source) -> FolderStore:
    cycles = [RunSettings(run_date) for run_date in CYCLE_DATES]
    return run_cycles(
        spark,
        resolve_plan(spark, source).tables,
        new_scratch_path(spark, "cycles"),
        cycles,
    )


def _rerun_last_failure(tables: BillingTables, store: RunStore) -> DataFrame:
    group = get_last_failed_group(store.register())
    if group is not None:
        run_extraction(
            tables, store, RunSettings(RERUN_DATE, Mode.ERROR, source_group=group)
        )
    return _read_register_with_totals(store).select(*RESULT_COLUMNS)


def _read_register_with_totals(store: RunStore) -> DataFrame:
    return with_ledger_totals(store.register(), store.audit_table("audit_byregion"))
