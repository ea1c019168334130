"""Compare the set-based ledger with a brute-force reference and check accounting invariants."""

import pytest

from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators import reconciliation
from ledgerfold.operators.books import failure_log
from ledgerfold.operators.failures import REASON_DESCRIPTIONS
from ledgerfold.queries.ledger import exact_shares_delta
from ledgerfold.runtime import checkpoint
from tests.comparing import collect_sorted_rows
from tests.scrambled import generate_random_billing
from tests.sequential_ledger import build_books, exact_share


@pytest.fixture(scope="module", params=[2, 3])
def billing(request):
    return generate_random_billing(seed=request.param, accounts=150)


@pytest.fixture(scope="module")
def books(spark, billing, tmp_path_factory):
    return checkpoint(
        billing.plan(spark, tmp_path_factory.mktemp("laws")).source_books()
    )


@pytest.fixture(scope="module")
def expected(billing):
    return build_books(billing.rows, adjustment_pair=(90, 91))


def test_random_tables_cover_every_branch(expected):
    reasons = {reason for book in expected.values() for _, reason in book.failures}
    assert reasons == set(REASON_DESCRIPTIONS) - {"10", "26", "27", "OVERFLOW"}
    assert {"BALANCED", "PLUGGED", "LOST"} <= {
        book.outcome for book in expected.values()
    }


def test_cells_match_sequential_ledger(books, expected):
    cells = [
        (*key, *c, *amounts)
        for key, b in expected.items()
        for c, amounts in b.cells.items()
    ]
    assert collect_sorted_rows(reconciliation.ledger(books, EXTRACTION_KEY)) == sorted(
        cells
    )


def test_failures_and_outcomes_match_sequential_ledger(books, expected):
    failures = {
        (*key, *failure) for key, book in expected.items() for failure in book.failures
    }
    log_rows = collect_sorted_rows(failure_log(books, EXTRACTION_KEY))
    assert {row[:-1] for row in log_rows} == failures and len(log_rows) == len(failures)
    assert all(detail == REASON_DESCRIPTIONS[reason] for *_, reason, detail in log_rows)
    outcomes = sorted((*key, book.outcome) for key, book in expected.items())
    assert collect_sorted_rows(books, *EXTRACTION_KEY, "outcome") == outcomes


def test_balanced_or_plugged_ledger_sums_to_billed_amount(books):
    reconciled_df = books.filter("outcome IN ('BALANCED', 'PLUGGED')")
    net_df = (
        reconciliation.ledger(reconciled_df)
        .groupBy(*EXTRACTION_KEY)
        .sum("post_general_mny")
    )
    assert collect_sorted_rows(net_df) == collect_sorted_rows(
        reconciled_df, *EXTRACTION_KEY, "billed_mny"
    )


def test_breakdown_by_cause_sums_to_difference(books):
    causes = collect_sorted_rows(
        reconciliation.split_difference_by_cause(books).drop("scope", *EXTRACTION_KEY)
    )
    assert all(difference == sum(parts) for difference, *parts in causes)
    assert all(any(column) for column in zip(*causes))


def test_exact_shares_delta_matches_rational_arithmetic(
    spark, scrambled, scrambled_dir
):
    def compute_net_amounts(**options):
        reference = build_books(scrambled.rows, adjustment_pair=(90, 91), **options)
        return {
            (*key, *c): amounts[2]
            for key, b in reference.items()
            for c, amounts in b.cells.items()
        }

    old = compute_net_amounts()
    new = compute_net_amounts(share=exact_share)
    changes = sorted(
        (*cell, old[cell], new[cell]) for cell in old if old[cell] != new[cell]
    )
    delta_df = exact_shares_delta(spark, scrambled_dir).drop("change_kind", "delta_mny")
    assert changes and collect_sorted_rows(delta_df) == changes
