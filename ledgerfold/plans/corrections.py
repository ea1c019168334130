"""Correct booked ledgers for invoices that were edited or withdrawn after booking.

An edit affects more than its own bill's amounts. It changes the weights and discount pools of both
its previous and its new extraction, and can make either fail or succeed. The affected groups are
therefore reallocated, each as a scope of one plan, and compared with the stored results.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import BOOK_KEY, CELL_KEY, EXTRACTION_KEY
from ledgerfold.operators import paged_books, reconciliation
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.plans.restatement import diff_cells
from ledgerfold.plans.run import RunReport, run_extraction
from ledgerfold.runtime import checkpoint
from ledgerfold.settings import WAITING_GROUP, Mode, RunSettings
from ledgerfold.sources.run_store import FolderStore, RunInProgressError
from ledgerfold.sources.tables import BillingTables

_COMPARISON_COLUMNS = ("claimed_group", *EXTRACTION_KEY, *CELL_KEY, "post_general_mny")


def find_outdated_groups(store: FolderStore, run_date: date) -> dict[int, RunSettings]:
    """Return rerun settings for each group with an edit or withdrawal since its last run.

    A rerun reuses the group's original settings with the new run date. Groups booked before the
    store was in use are excluded because it has no ledger for them.
    """
    changes = store.invoice_changes().filter("change_kind IN ('EDITED', 'WITHDRAWN')")
    active_entries = store.register().filter(
        "processed_group = ext_group_id AND status != 'INVALID'"
    )
    groups = changes.select("claimed_group").intersect(
        active_entries.select("ext_group_id")
    )
    overrides = {"run_date": run_date, "mode": Mode.ERROR}
    return {
        group: replace(store.run_of(group).settings, source_group=group, **overrides)
        for (group,) in sorted(groups.collect())
    }


def compute_pending_corrections(
    tables: BillingTables, store: FolderStore, run_date: date
) -> DataFrame:
    """Return the ledger cells that a rerun on ``run_date`` would change, per ``claimed_group``.

    Uses the source invoices as of the last run and does not write to the store. Groups that were
    run with the same settings share a single scan of the bill lines.
    """
    groups_by_settings = defaultdict(list)
    for group, settings in find_outdated_groups(store, run_date).items():
        groups_by_settings[
            replace(settings, source_group=WAITING_GROUP).to_json()
        ].append(group)
    versions = [
        _read_booked_cells(
            store, [group for groups in groups_by_settings.values() for group in groups]
        )
    ]
    for settings, groups in groups_by_settings.items():
        rerun_tables = tables.replace(inv_summary=store.standing_documents(groups))
        versions.append(
            _recompute_cells(LedgerPlan(rerun_tables, RunSettings.from_json(settings)))
        )
    return diff_cells(reduce(DataFrame.union, versions), ["claimed_group"])


def apply_corrections(
    tables: BillingTables, store: FolderStore, run_date: date
) -> list[RunReport]:
    """Rerun every group reported by :func:`compute_pending_corrections`, oldest first.

    Groups whose edits do not change any cell are skipped. If interrupted, resume the open run and
    call this function again.
    """
    with store.writing():
        if store.open_run() is not None:
            raise RunInProgressError(
                "the open run must be finished before anything is corrected"
            )
        rerun_settings = find_outdated_groups(store, run_date)
        pending_groups = (
            compute_pending_corrections(tables, store, run_date)
            .select("claimed_group")
            .distinct()
        )
        return [
            run_extraction(tables, store, rerun_settings[group])
            for (group,) in sorted(pending_groups.collect())
        ]


def _read_booked_cells(store: FolderStore, groups: list[int]) -> DataFrame:
    """Read the groups' booked cells, using the latest successful entry for each extraction.

    A leftover that duplicates another extraction has the same amounts and is counted only once.
    """
    latest_extractions = (
        store.register()
        .filter(F.col("processed_group").isin(groups) & (F.col("status") == "SUCCESS"))
        .groupBy("processed_group", *EXTRACTION_KEY)
        .agg(F.expr("max(extraction_seq) AS extraction_seq"))
        .withColumnRenamed("processed_group", "claimed_group")
    )
    cells = store.audit_table("audit_byregion").filter(
        F.col("ext_group_id").isin(groups)
    )
    return cells.join(latest_extractions, "extraction_seq").selectExpr(
        *_COMPARISON_COLUMNS, "'old' AS scope"
    )


def _recompute_cells(plan: LedgerPlan) -> DataFrame:
    with plan.sized_tasks():
        pages = plan.fitted_books(plan.slices(plan.claimed_bills()))
        pages = checkpoint(
            pages.select(*BOOK_KEY, "overleaf", *reconciliation.CLOSING_COLUMNS)
        )
    return (
        reconciliation.ledger(paged_books.filter_successful_pages(pages))
        .withColumnRenamed("scope", "claimed_group")
        .selectExpr(*_COMPARISON_COLUMNS, "'new' AS scope")
    )
