"""Hand-calculated allocation, discount and reconciliation cases, each on its own VAT date."""

from collections import defaultdict
from datetime import date

import pytest

from ledgerfold.keys import CELL_KEY, CELL_AMOUNT_COLUMNS
from ledgerfold.operators import books, reconciliation
from ledgerfold.runtime import checkpoint
from ledgerfold.settings import RunSettings, VariableNames
from tests.billing import Billing, day
from tests.comparing import collect_sorted_rows

NORTH = 1
SOUTH = 2
RATIO = 20
ACCOUNT = 30
NATIONAL = 40
CONFIGURED = 60
UNCONFIGURED = 70
GENERAL = 79
OFFSET = 80
SPECIFIC = 81
STACKED = 82
ADJUSTMENT = 90
ADJUSTED = 91
MISNAMED = 101
TWO_RULES = 102
SENSELESS = 103
NO_RULE = 104
NO_POLICY = 105


def make_configured_billing() -> Billing:
    return (
        Billing.configured()
        .code(NORTH, 1, "RE", "ETPRODUCTS01", ratio="Y")
        .code(SOUTH, 1, "RE", "ETPRODUCTS02", ratio="Y")
        .code(RATIO, 2, "RE")
        .code(ACCOUNT, 3, "RE")
        .code(NATIONAL, 4, "RE")
        .code(CONFIGURED, 6, "RE")
        .code(UNCONFIGURED, 7, "RE")
        .code(OFFSET, 3, "DS", charges=[ACCOUNT, None])
        .code(SPECIFIC, 5, "DS", charges=[NORTH, SOUTH, SOUTH])
        .code(STACKED, 5, "DS", charges=[SOUTH, NATIONAL])
        .code(GENERAL, 5, "DG", charges=[NORTH, SOUTH, ADJUSTED])
        .code(ADJUSTMENT, 5, "DS", charges=[ADJUSTED])
        .code(ADJUSTED, 3, "RE")
        .code(MISNAMED, 1, "RE", "ETPRODUCTS09")
        .code(TWO_RULES, 3, "DS", charges=[ACCOUNT, ACCOUNT])
        .code(SENSELESS, 5, "RE")
        .code(NO_RULE, 3, "DS")
        .add("revenuecode", (NO_POLICY, "Unclassified"))
        .add("company_regions", (2, "77", 6, "RE"), (2, "78", 6, "RE"))
        .variable("CO2_DEFAULTREGION", 3)
        .variable("CO2_INV_DEFAULT REVCODE", NATIONAL)
        .variable("CO2_INV_DEFAULT REGION", 0)
        .variable("CO3_INV_DEFAULT REVCODE", NATIONAL)
    )


def same(amount):
    return (amount, amount, amount)


#: Case name -> (bills as (amounts, options), expected cells, expected outcome or failures)
CASES = {
    "whole amounts go to the named, national or configured region": (
        [({SOUTH: 10, NATIONAL: -20, CONFIGURED: 0, UNCONFIGURED: 40}, {})],
        {
            (SOUTH, "02"): same(10),
            (NATIONAL, "00"): same(-20),
            (CONFIGURED, "77"): same(0),
            (UNCONFIGURED, "0"): same(40),
        },
        "BALANCED",
    ),
    "ratio shares are rounded and the residue is plugged": (
        [({NORTH: 1000, SOUTH: 2000, RATIO: 1001, NATIONAL: 0}, {})],
        {
            (NORTH, "01"): same(1000),
            (SOUTH, "02"): same(2000),
            (RATIO, "01"): same(330),
            (RATIO, "02"): same(670),
            (NATIONAL, "00"): same(1),
        },
        "PLUGGED",
    ),
    "without weights ratio revenue goes to the default region": (
        [({RATIO: 1001}, {})],
        {(RATIO, "03"): same(1001)},
        "BALANCED",
    ),
    "without a default region it fails": (
        [({RATIO: 5}, {"company": 3})],
        {},
        {(RATIO, "15")},
    ),
    "weights that cancel fail the code and keep the others": (
        [({NORTH: 50, SOUTH: -50, RATIO: 5}, {})],
        {(NORTH, "01"): same(50), (SOUTH, "02"): same(-50)},
        {(RATIO, "16")},
    ),
    "account regions merge into sales regions and so do their discounts": (
        [
            ({ACCOUNT: 100, OFFSET: -10}, {}),
            ({ACCOUNT: 200, OFFSET: -400}, {"region": "east"}),
        ],
        {(ACCOUNT, "01"): (300, -110, -110)},
        "BALANCED",
    ),
    "one unmapped region fails the whole code": (
        [({ACCOUNT: 100}, {}), ({ACCOUNT: 1, OFFSET: -1}, {"region": None})],
        {},
        {(ACCOUNT, "18"), (OFFSET, "20")},
    ),
    "money of an account without attributes is lost without a default cell": (
        [({ACCOUNT: 100}, {}), ({ACCOUNT: 7}, {"region": ...})],
        {(ACCOUNT, "01"): same(100)},
        "LOST",
    ),
    "a code billed only to such accounts fails": (
        [({ACCOUNT: 7, OFFSET: -1}, {"region": ...})],
        {},
        {(ACCOUNT, "17"), (OFFSET, "19")},
    ),
    "an uncovered discount ends in the default cell": (
        [({ACCOUNT: 100, NATIONAL: 50}, {}), ({OFFSET: -30}, {"region": "south"})],
        {(ACCOUNT, "01"): same(100), (NATIONAL, "00"): same(20)},
        "PLUGGED",
    ),
    "each discount sees the earlier balances and general ones come last": (
        [
            ({NORTH: 4000, SOUTH: 4000, NATIONAL: 2000}, {}),
            ({SPECIFIC: -4000, STACKED: -2000, GENERAL: -1500}, {}),
        ],
        {
            (NORTH, "01"): (4000, 2000, 1000),
            (SOUTH, "02"): (4000, 1000, 500),
            (NATIONAL, "00"): (2000, 1000, 1000),
        },
        "BALANCED",
    ),
    "a specific discount skips a negative cell": (
        [({NORTH: 4000, SOUTH: -1000, SPECIFIC: -2000}, {})],
        {(NORTH, "01"): (4000, 2000, 2000), (SOUTH, "02"): same(-1000)},
        "BALANCED",
    ),
    "a general discount does not": (
        [({NORTH: 4000, SOUTH: -1000, GENERAL: -2000}, {})],
        {(NORTH, "01"): (4000, 4000, 2000), (SOUTH, "02"): (-1000, -1000, -500)},
        "LOST",
    ),
    "skipping all targets is no failure": (
        [({NORTH: -10, SPECIFIC: -5}, {})],
        {(NORTH, "01"): same(-10)},
        "LOST",
    ),
    "an empty pool or no target is": (
        [({NORTH: 0, SPECIFIC: -5, STACKED: -5}, {})],
        {(NORTH, "01"): same(0)},
        {(SPECIFIC, "16"), (STACKED, "23")},
    ),
    "the adjustment goes to each of its cells in full": (
        [
            ({ADJUSTED: 100, ADJUSTMENT: -7}, {}),
            ({ADJUSTED: -100}, {"region": "south"}),
        ],
        {(ADJUSTED, "01"): (100, 93, 93), (ADJUSTED, "02"): (-100, -107, -107)},
        "LOST",
    ),
    "it opens a cell that later discounts can reach": (
        [({ADJUSTMENT: 4000, GENERAL: -1000}, {})],
        {(ADJUSTED, "01"): (0, 4000, 3000)},
        "BALANCED",
    ),
    "validation reports every violation and allocates nothing": (
        [({NATIONAL: 9, MISNAMED: 1, TWO_RULES: 1, NO_POLICY: 0, SENSELESS: 1}, {})],
        {},
        {(MISNAMED, "NAME"), (TWO_RULES, "RULES"), (NO_POLICY, "12")},
    ),
    "a failed code leaves the difference unplugged": (
        [({NATIONAL: 9, SENSELESS: 1, NO_RULE: -3}, {})],
        {(NATIONAL, "00"): same(9)},
        {(SENSELESS, "ROUTE"), (NO_RULE, "21")},
    ),
    "a difference needs a default code": (
        [({OFFSET: -1}, {"company": 9})],
        {},
        {(None, "24")},
    ),
    "and a default region": ([({OFFSET: -1}, {"company": 3})], {}, {(None, "25")}),
    "codes are numbers and null money is zero": (
        [({" 040 ": 5, "40": None, "X40": 100, "999": 100}, {})],
        {(NATIONAL, "00"): same(5)},
        "BALANCED",
    ),
}


@pytest.fixture(scope="module")
def booked(spark, tmp_path_factory):
    """Map each case name to its cells and its failures, or its outcome if nothing failed."""
    billing = make_configured_billing()
    for vat_day, (bills, *_) in enumerate(CASES.values(), 1):
        for amounts, options in bills:
            billing.bill(vat_day, amounts, **options)
    books_df = checkpoint(
        billing.plan(spark, tmp_path_factory.mktemp("cases")).source_books()
    )
    cells = defaultdict(dict)
    failures = defaultdict(set)
    for row in collect_sorted_rows(
        reconciliation.ledger(books_df), "vat_date", *CELL_KEY, *CELL_AMOUNT_COLUMNS
    ):
        cells[row[0]][row[1:3]] = row[3:]
    for row in collect_sorted_rows(
        books.failure_log(books_df), "vat_date", "revenue_code_id", "reason"
    ):
        failures[row[0]].add(row[1:])
    outcomes = dict(collect_sorted_rows(books_df, "vat_date", "outcome"))
    return {
        name: (cells[day(vat_day)], failures[day(vat_day)] or outcomes[day(vat_day)])
        for vat_day, name in enumerate(CASES, 1)
    }


@pytest.mark.parametrize("name", CASES)
def test_ledger_case_matches_expected(booked, name):
    assert booked[name] == CASES[name][1:]


@pytest.mark.parametrize(
    ("settings", "reason"), [([], "26"), ([None], "27"), (["90 91"], "27")]
)
def test_prorated_discounts_require_valid_adjustment_pair(
    spark, tmp_path, settings, reason
):
    billing = make_configured_billing().bill(1, {NORTH: 100, SPECIFIC: -10})
    billing.rows["config_variables"].clear()
    for text in settings:
        billing.variable("DISC_ADJ_REVENUE", text=text)
    failures_df = books.failure_log(billing.plan(spark, tmp_path).source_books())
    assert collect_sorted_rows(failures_df, "revenue_code_id", "reason") == [
        (SPECIFIC, reason)
    ]


def test_adjustment_creates_cell_only_when_target_exists(spark, tmp_path):
    billing = make_configured_billing().variable(
        "DISC_ADJ_REVENUE", text=f"{ADJUSTMENT},555", since=day(1)
    )
    billing.bill(1, {ADJUSTMENT: -7}).bill(2, {ADJUSTMENT: -7, ADJUSTED: 10})
    books_df = checkpoint(billing.plan(spark, tmp_path).source_books())
    assert collect_sorted_rows(books.failure_log(books_df), "vat_date", "reason") == [
        (day(1), "23")
    ]
    assert collect_sorted_rows(
        reconciliation.ledger(books_df), "vat_date", *CELL_KEY, "post_general_mny"
    ) == [
        (day(2), ADJUSTED, "01", 3),
        (day(2), 555, "01", 0),
    ]


def test_defaults_resolve_by_configured_name_and_effective_date(spark, tmp_path):
    run_date = date(2024, 6, 1)
    billing = (
        Billing.configured()
        .variable("OWN", 1)
        .variable("OWN", 8, since=run_date, until=run_date)
        .variable("OWN", 9, since=run_date)
        .variable("OWN", 2, since=date(2024, 6, 2))
        .variable("SHARED", 3, until=date(2024, 5, 31))
        .variable("SHARED", 4, since=None)
        .variable("CODE", 100)
    )
    variable_names = VariableNames(
        ratio_region={9: "OWN"},
        ratio_region_of_others="SHARED",
        plug_code={3: "CODE"},
        plug_region={},
    )
    plan = billing.plan(
        spark, tmp_path, RunSettings(run_date, variables=variable_names)
    )
    assert collect_sorted_rows(plan.lookups.company_defaults()) == [
        (2, None, None, None),
        (3, None, 100, None),
        (4, None, None, None),
        (9, "08", None, None),
    ]
