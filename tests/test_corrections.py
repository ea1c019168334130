"""Tests for ledger corrections when invoices are edited or withdrawn after posting."""

from dataclasses import replace
from datetime import date

from ledgerfold.cli import main
from ledgerfold.plans.corrections import (
    apply_corrections,
    find_outdated_groups,
    compute_pending_corrections,
)
from ledgerfold.plans.run import RunReport, run_extraction
from ledgerfold.settings import Mode, RunSettings
from ledgerfold.sources.run_store import FolderStore
from tests.billing import SETTINGS, Billing, day
from tests.comparing import collect_sorted_rows

FEBRUARY = RunSettings(date(2025, 2, 3))
MARCH = date(2025, 3, 3)
CORRECTION_COLUMNS = (
    "vat_date",
    "revenue_code_id",
    "region_code",
    "change_kind",
    "delta_mny",
)


def make_original_billing() -> Billing:
    """Build billing data where two bills on day 1 set equal weights for allocating a third."""
    billing = Billing.configured().code(20, 2, "RE").code(40, 4, "RE")
    billing.code(11, 1, "RE", "ETPRODUCT_01", "Y").code(
        12, 1, "RE", "ETPRODUCT_02", "Y"
    )
    billing.bill(1, {11: 1000}).bill(1, {12: 1000}).bill(1, {20: 4000})
    return billing.bill(2, {40: 700}).bill(3, {40: 900})


def make_corrected_billing() -> Billing:
    """Build the original billing data with the second invoice redated and the fourth removed."""
    billing = make_original_billing()
    first, second, third, _, fifth = billing.rows["inv_summary"]
    billing.rows["inv_summary"] = [
        first,
        (*second[:3], day(9), *second[4:]),
        third,
        fifth,
    ]
    return billing


def test_preview_matches_applied_corrections(spark, tmp_path, metered):
    original_tables = make_original_billing().tables(spark, tmp_path / "billed")
    store = FolderStore(spark, str(tmp_path / "store"), original_tables)
    run_extraction(original_tables, store, SETTINGS)
    assert compute_pending_corrections(original_tables, store, MARCH).isEmpty()

    corrected_tables = make_corrected_billing().tables(spark, tmp_path / "corrected")
    run_extraction(corrected_tables, store, FEBRUARY)
    with metered() as meter:
        pending_df = compute_pending_corrections(corrected_tables, store, MARCH)
        preview = collect_sorted_rows(pending_df, "claimed_group", *CORRECTION_COLUMNS)
    assert (
        meter.rows_out("FileScan.*sum_attr_1_value")
        == corrected_tables["billdetails"].count()
    )
    assert preview == [
        (1, day(1), 12, "02", "REMOVED", -1000),
        (1, day(1), 20, "01", "CHANGED", 2000),
        (1, day(1), 20, "02", "REMOVED", -2000),
        (1, day(2), 40, "00", "REMOVED", -700),
        (1, day(9), 12, "02", "ADDED", 1000),
    ]
    assert collect_sorted_rows(store.register(), "status") == [("SUCCESS",)] * 3

    path_args = [
        "--tables",
        str(tmp_path / "corrected"),
        "--store",
        str(tmp_path / "store"),
    ]
    assert main(["correct", "--run-date", str(MARCH), *path_args]) == 0
    journal_df = (
        RunReport(store, 2)
        .journal()
        .groupBy(*CORRECTION_COLUMNS[:3])
        .sum("post_general_mny")
    )
    nonzero_deltas = [row for row in collect_sorted_rows(journal_df) if row[-1] != 0]
    assert nonzero_deltas == [(*row[1:4], row[5]) for row in preview]
    assert apply_corrections(corrected_tables, store, MARCH) == []


def test_reverted_edits_do_not_trigger_rerun(spark, tmp_path):
    original_tables = make_original_billing().tables(spark, tmp_path / "billed")
    store = FolderStore(spark, str(tmp_path / "store"), original_tables)
    exact_settings = replace(SETTINGS, exact_shares=True)
    run_extraction(original_tables, store, exact_settings)
    run_extraction(
        make_corrected_billing().tables(spark, tmp_path / "corrected"), store, FEBRUARY
    )
    store.take_up(original_tables["inv_summary"], FEBRUARY)

    rerun_settings = replace(
        exact_settings, run_date=MARCH, mode=Mode.ERROR, source_group=1
    )
    assert find_outdated_groups(store, MARCH) == {1: rerun_settings}
    assert apply_corrections(original_tables, store, MARCH) == []
