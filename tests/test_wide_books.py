"""Tests for extractions whose amounts overflow 64 bits or whose cells do not fit in one row."""

import pytest
from pyspark.sql import functions as F

from ledgerfold.functions.wide import checked_sum, wide_sum
from ledgerfold.keys import BOOK_KEY
from ledgerfold.operators import books, paged_books, reconciliation, revenue
from ledgerfold.operators.warning_log import warning_log
from ledgerfold.plans.run import run_extraction
from ledgerfold.queries.revenue import extraction_headroom, extraction_totals
from ledgerfold.runtime import checkpoint
from ledgerfold.sources.run_store import FolderStore
from tests.billing import SETTINGS, Billing, day
from tests.comparing import collect_sorted_rows
from tests.scrambled import generate_random_billing

HUGE_AMOUNT = 6 * 10**18


def make_sum_overflow_billing() -> Billing:
    """Build billing data where days 1 to 5 each overflow a different sum and days 6 and 7 do not."""
    billing = Billing.configured().code(40, 4, "RE").code(41, 4, "RE").code(30, 3, "RE")
    billing.code(90, 5, "DS", charges=[40, 41])
    billing.bill(1, {40: HUGE_AMOUNT}).bill(1, {40: HUGE_AMOUNT})
    billing.bill(2, {40: -HUGE_AMOUNT, 41: -HUGE_AMOUNT})
    billing.bill(3, {30: HUGE_AMOUNT}).bill(3, {30: HUGE_AMOUNT}, region="east")
    billing.bill(4, {40: HUGE_AMOUNT}).add(
        "inv_summary", billing.rows["inv_summary"][-1]
    )
    billing.bill(5, {40: 1, 41: 1, 90: HUGE_AMOUNT})
    billing.bill(6, {40: HUGE_AMOUNT}).bill(6, {40: HUGE_AMOUNT}).bill(
        6, {40: -HUGE_AMOUNT}
    )
    return billing.bill(7, {40: 2**63 - 1})


def test_wide_sum_is_exact_and_checked_sum_is_null_on_overflow(spark):
    groups = [
        [2**63 - 1, 1],
        [-(2**63), -1],
        [-(2**63)],
        [HUGE_AMOUNT, HUGE_AMOUNT, -HUGE_AMOUNT - 1],
        [5, None],
    ]
    rows = [
        (number, amount) for number, amounts in enumerate(groups) for amount in amounts
    ]
    by_group = spark.createDataFrame(rows, "number int, amount bigint").groupBy(
        "number"
    )
    assert collect_sorted_rows(
        by_group.agg(F.expr(wide_sum("amount")), F.expr(checked_sum("amount")))
    ) == [
        (0, 2**63, None),
        (1, -(2**63) - 1, None),
        (2, -(2**63), -(2**63)),
        (3, HUGE_AMOUNT - 1, HUGE_AMOUNT - 1),
        (4, 5, None),
    ]


@pytest.mark.parametrize("paged", [False, True])
def test_only_overflowing_extractions_fail(spark, tmp_path, paged):
    tables = make_sum_overflow_billing().tables(spark, tmp_path / "tables")
    store = FolderStore(spark, str(tmp_path / "store"), tables)
    report = run_extraction(tables, store, SETTINGS, paged=paged)
    result_columns = ("vat_date", "status", "tot_revenue_mny", "allocated_mny")
    assert collect_sorted_rows(report.extractions(), *result_columns) == [
        *((day(number), "FAILED", None, 0) for number in (1, 2, 3, 4)),
        (day(5), "FAILED", HUGE_AMOUNT + 2, None),
        (day(6), "SUCCESS", HUGE_AMOUNT, HUGE_AMOUNT),
        (day(7), "SUCCESS", 2**63 - 1, 2**63 - 1),
    ]
    failures = collect_sorted_rows(
        report.audit_table("failure_log"), "revenue_code_id", "reason"
    )
    assert failures == [(None, "OVERFLOW")] * 5
    assert collect_sorted_rows(
        report.summary(), "extraction_count", "allocated_mny"
    ) == [(2, None), (5, None)]


def test_totals_and_headroom_report_overflow_before_run(spark, tmp_path):
    folder = make_sum_overflow_billing().save(tmp_path)
    totals = [None] * 4 + [HUGE_AMOUNT + 2, HUGE_AMOUNT, 2**63 - 1]
    expected = [(day(number), total) for number, total in enumerate(totals, 1)]
    assert (
        collect_sorted_rows(
            extraction_totals(spark, folder), "vat_date", "tot_revenue_mny"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            extraction_headroom(spark, folder), "vat_date", "volume_mny"
        )
        == expected
    )


def test_merging_slices_propagates_overflow(spark, tmp_path):
    plan = make_sum_overflow_billing().plan(spark, tmp_path)
    slices = plan.slices(plan.source_bills()).filter("revenue_code_id = 40")
    merged = revenue.merged_slices(
        slices.union(slices.withColumn("billed_mny", F.lit(1)))
    )
    assert collect_sorted_rows(
        merged.dropna(subset="billed_mny"), "vat_date", "billed_mny"
    ) == [(day(5), 2)]


OUTPUT_READERS = {
    "ledger": reconciliation.ledger,
    "failures": books.failure_log,
    "warnings": warning_log,
    **{
        array: lambda books_df, array=array: books.entries(books_df, array)
        for array in ("codes", "weights", "offsets", "shares")
    },
}


def assert_paged_matches_fold(plan):
    slices = checkpoint(plan.slices(plan.source_bills()))
    folded_df = checkpoint(plan.books(slices))
    paged_df = checkpoint(plan.paged_books(slices))
    for name, read in OUTPUT_READERS.items():
        assert collect_sorted_rows(read(paged_df)) == collect_sorted_rows(
            read(folded_df)
        ), name
    return paged_df


def test_paged_books_match_folded_books(spark, tmp_path):
    assert_paged_matches_fold(
        generate_random_billing(seed=2, accounts=150).plan(spark, tmp_path)
    )


def test_page_size_is_independent_of_extraction_width(spark, tmp_path):
    charges = range(1000, 2500)
    billing = Billing.configured()
    for code in charges:
        billing.code(code, 4, "RE")
    billing.code(70, 5, "DS", charges=charges[::2]).code(
        71, 5, "DS", charges=charges[1::2]
    )
    billing.code(72, 5, "DG", charges=charges)
    billing.bill(
        1,
        {code: 7 * code for code in charges}
        | {70: -(10**6), 71: -(10**5), 72: -(10**6)},
    )
    paged_df = assert_paged_matches_fold(billing.plan(spark, tmp_path))
    size_expr = "size(codes) + size(cells) + size(shares)"
    assert collect_sorted_rows(paged_df, f"max({size_expr})", f"sum({size_expr})") == [
        (1, 1503 + 1500 + 3000)
    ]


@pytest.mark.parametrize("seed", [2, 3])
def test_book_width_does_not_exceed_estimated_upper_bound(spark, tmp_path, seed):
    plan = generate_random_billing(seed=seed, accounts=150).plan(spark, tmp_path)
    slices = checkpoint(plan.slices(plan.source_bills()))
    size_expr = " + ".join(
        f"size({array})" for array in ("codes", "cells", "offsets", "shares", "skipped")
    )
    books_with_widths = plan.books(slices).join(
        plan.book_widths(slices), list(BOOK_KEY)
    )
    sizes = collect_sorted_rows(books_with_widths, size_expr, "most_entries")
    assert sizes and all(
        actual <= upper_bound <= plan.lookups.widest_book
        for actual, upper_bound in sizes
    )


def make_wide_and_narrow_billing() -> Billing:
    """Build bills with 30 charge codes on days 1 and 2, a failing code on day 2 and two codes on day 3."""
    charges = range(100, 130)
    billing = Billing.configured()
    for code in charges:
        billing.code(code, 4, "RE")
    billing.code(70, 5, "DS", charges=charges).code(71, 1, "DG")
    amounts_by_code = dict.fromkeys(charges, 1000) | {70: -3000}
    return (
        billing.bill(1, amounts_by_code)
        .bill(2, amounts_by_code | {71: -10})
        .bill(3, {100: 500, 70: -50})
    )


def test_pages_only_books_that_may_exceed_entry_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerfold.plans.ledger.ENTRIES_PER_ROW", 20)
    plan = make_wide_and_narrow_billing().plan(spark, tmp_path)
    slices = checkpoint(plan.slices(plan.source_bills()))
    folded_df = checkpoint(plan.books(slices))
    paged_df = checkpoint(plan.fitted_books(slices))
    is_paged = paged_df.groupBy("vat_date").agg(F.count("*") > 1)
    assert collect_sorted_rows(is_paged) == [
        (day(1), True),
        (day(2), True),
        (day(3), False),
    ]
    for name, read in OUTPUT_READERS.items():
        assert collect_sorted_rows(read(paged_df)) == collect_sorted_rows(
            read(folded_df)
        ), name
    assert collect_sorted_rows(
        paged_books.summarise_results(paged_df)
    ) == collect_sorted_rows(reconciliation.results(folded_df))
    ledger_rows = collect_sorted_rows(
        reconciliation.ledger(paged_books.filter_successful_pages(paged_df))
    )
    assert ledger_rows == collect_sorted_rows(
        reconciliation.ledger(reconciliation.filter_successful_books(folded_df))
    )
    assert len(ledger_rows) == 31


def test_run_pages_wide_extractions_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerfold.plans.ledger.ENTRIES_PER_ROW", 20)
    tables = make_wide_and_narrow_billing().tables(spark, tmp_path / "tables")
    report = run_extraction(
        tables, FolderStore(spark, str(tmp_path / "store"), tables), SETTINGS
    )
    assert collect_sorted_rows(
        report.extractions(), "vat_date", "status", "cell_count", "allocated_mny"
    ) == [
        (day(1), "SUCCESS", 30, 27_000),
        (day(2), "FAILED", 30, 27_000),
        (day(3), "SUCCESS", 1, 450),
    ]
