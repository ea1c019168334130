"""Test report and control queries on small tables against manually calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ledgerfold.queries import discover_queries
from tests.billing import Billing, day, make_timestamp
from tests.comparing import collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
FIRST_DAY = (2, "PERIODIC", day(1))
SECOND_DAY = (2, "PERIODIC", day(2))

#: Maps each query name to a function that returns its input tables and expected rows.
CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def make_national_billing(*codes: int) -> Billing:
    billing = Billing.configured()
    for code in codes:
        billing.code(code, 4, "RE")
    return billing


def make_weighted_billing(*regions: str) -> Billing:
    """Build billing data where codes 1, 2, ... set the region weights used to allocate code 20."""
    billing = (
        Billing.configured()
        .code(20, 2, "RE")
        .add("company_regions", (2, "03", None, None))
    )
    for code, region in enumerate(regions, 1):
        billing.code(code, 1, "RE", f"ETPRODUCTS{region}", ratio="Y")
    return billing


def line(
    account: str, bill_seq: int, amount: int | None, code: str | None = "40", feed=-1
) -> tuple:
    return (account, bill_seq, code, feed, amount, None, make_timestamp())


def invoice(
    account: str,
    bill_seq: int | None,
    vat_day: int = 1,
    loaded_at=None,
    document_type="IN",
) -> tuple:
    return (
        account,
        bill_seq,
        "Company 2",
        day(vat_day),
        0,
        document_type,
        loaded_at or make_timestamp(),
    )


@case
def monthly_code_trend():
    """February has no bills, and the year-to-date total resets in January."""
    billing = (
        make_national_billing(40)
        .bill(-5, {40: -200})
        .bill(1, {40: 60}, group=7)
        .bill(31, {40: 40})
    )
    return billing.bill(61, {40: 30}, bill_type=4), [
        (2, 40, date(2023, 12, 1), -200, 0, -200, None),
        (2, 40, JANUARY, 100, -200, 100, 1.5),
        (2, 40, MARCH, 30, 0, 130, None),
    ]


@case
def recurring_revenue_movement():
    """An account billed a zero amount still counts as active; March has no bills."""
    billing = make_national_billing(40).bill(32, {40: 9999}, bill_type=4)
    amounts_by_account = {
        "up": {1: 10, 32: 15},
        "down": {1: 20, 32: 0},
        "back": {1: 7, 92: 8},
        "new": {32: 3},
    }
    for account, amounts_by_day in amounts_by_account.items():
        for bill_day, amount in amounts_by_day.items():
            billing.add("billsummary", (account, bill_day, 1, make_timestamp(bill_day)))
            billing.add("inv_summary", invoice(account, bill_day, bill_day))
            billing.add("billdetails", line(account, bill_day, amount))
    return billing, [
        (2, JANUARY, 0, 37, 0, 0, 0, 37),
        (2, FEBRUARY, 37, 3, -7, 5, -20, 18),
        (2, MARCH, 18, 0, -18, 0, 0, 0),
        (2, APRIL, 0, 8, 0, 0, 0, 8),
    ]


@case
def top_accounts_by_region():
    """Only the first nine of eleven tied accounts rank in the top ten."""
    billing = make_national_billing(40)
    for amount in [5] * 11 + [6]:
        billing.bill(1, {40: amount}, region="east" if amount == 6 else "north")
    billing.bill(1, {40: -1}, region="nowhere").bill(1, {40: 3}, region=...)
    return billing, [
        (2, None, 1, "000013", 3, 2),
        (2, None, 2, "000012", -1, 2),
        (2, "01", 1, "000011", 6, 61),
        *((2, "01", n + 2, f"00000{n}", 5, 61) for n in range(9)),
    ]


@case
def account_revenue_concentration():
    """The accounts ranked second and third start at exactly 80% and 95% of cumulative revenue."""
    billing = make_national_billing(40)
    for amount in (25, 150, 25, 800, 0, -40):
        billing.bill(1, {40: amount})
    return billing, [
        (2, "000000", 25, 3, 975, 0.975, "C"),
        (2, "000001", 150, 2, 950, 0.95, "B"),
        (2, "000002", 25, 4, 1000, 1.0, "C"),
        (2, "000003", 800, 1, 800, 0.8, "A"),
    ]


@case
def gross_to_net_rollup():
    """The day 2 extraction fails and is excluded from the rollup."""
    billing = (
        make_national_billing(40)
        .code(30, 3, "RE")
        .add("revenuecode", (41, "No policy"))
    )
    billing.code(81, 5, "DS", charges=[40]).code(79, 5, "DG", charges=[40])
    billing.bill(1, {40: 8000, 30: 500, 81: -1000, 79: -2000}).bill(2, {40: 1, 41: 1})
    return billing.bill(32, {40: 70}, company=3), [
        (0, 2, JANUARY, "00", 8000, -1000, -2000, 5000),
        (0, 2, JANUARY, "01", 500, 0, 0, 500),
        (0, 3, FEBRUARY, "00", 70, 0, 0, 70),
        (1, 2, JANUARY, None, 8500, -1000, -2000, 5500),
        (1, 3, FEBRUARY, None, 70, 0, 0, 70),
        (2, 2, None, None, 8500, -1000, -2000, 5500),
        (2, 3, None, None, 70, 0, 0, 70),
        (3, None, None, None, 8570, -1000, -2000, 5570),
    ]


@case
def monetary_unit_audit_sample():
    """With a total of 3, sampling points repeat: 333 at offset 0, 334 at 1 and 333 at 2."""
    lines = [line("b", 1, 5), line("b", 1, -3), line("a", 10, 1), line("a", 2, None)]
    billing = Billing().add(
        "billdetails", *lines, line("a", 1, -4), line("c", 1, 90, feed=0)
    )
    return billing, [("a", 10, 1, 0, 333), ("b", 1, 2, 1, 667)]


@case
def revenue_leakage_waterfall():
    billing = (
        make_national_billing(40)
        .bill(1, {40: 1, "4x": 2, 41: 4})
        .bill(1, {40: 8}, bill_type=2)
    )
    billing.bill(1, {40: 16}, document="in").bill(1, {40: 32}, company=5).bill(
        None, {40: 64}
    )
    billing.bill(1, {" 040 ": 128}, group=3)
    billing.add("billdetails", line("x", 1, 256), line("x", 1, None, "4x", feed=None))
    amounts_by_outcome = {
        "WAITING": 1,
        "BAD_CODE": 2,
        "UNKNOWN_CODE": 4,
        "OTHER_BILL_TYPE": 8,
        "NO_INVOICE": 16,
    }
    amounts_by_outcome |= {
        "UNKNOWN_COMPANY": 32,
        "NO_VAT_DATE": 64,
        "NOT_WAITING": 128,
        "NO_BILL": 256,
    }
    amounts_by_outcome |= {"OTHER_FEED": 0}
    return billing, [
        (JANUARY, outcome, 1, amount)
        for outcome, amount in sorted(amounts_by_outcome.items())
    ]


@case
def bill_invoice_match():
    billing = (
        make_national_billing(40)
        .bill(1, {40: 1})
        .bill(1, {})
        .bill(1, {40: 5, 41: None}, document="CN")
    )
    billing.add("inv_summary", invoice("x", 7), invoice("x", 7), invoice("x", None))
    return billing, [
        ("000001", 1, 0, 1, 1, 0),
        ("000002", 1, 2, 1, 0, 5),
        ("x", 7, 0, 0, 2, 0),
    ]


@case
def bill_sequence_gaps():
    billing = Billing().add(
        "billsummary", *(("a", n, None, make_timestamp()) for n in (2, 3, 3, 7, 9))
    )
    orphaned_lines = [line("a", 4, 10), line("a", 6, 5, feed=3), line("a", 6, None)]
    billing.add(
        "billdetails",
        *orphaned_lines,
        line("a", 1, 99),
        line("a", 7, 99),
        line("b", 5, 99),
    )
    return billing, [("a", 4, 6, 3, 15), ("a", 8, 8, 0, 0)]


@case
def repeated_bill_inflation():
    """Join fan-out from two bill rows and three invoice rows counts a refund six times."""
    billing = (
        make_national_billing(40).bill(1, {40: -10}).bill(1, {40: 100}).bill(2, {40: 7})
    )
    billing.add("billsummary", billing.rows["billsummary"][0])
    billing.add("inv_summary", *billing.rows["inv_summary"][:1] * 2)
    billing.add("billdetails", billing.rows["billdetails"][2])
    return billing, [(*FIRST_DAY, 40, 90, -50, 1), (*SECOND_DAY, 14, 14, 0, 0)]


@case
def register_invoice_audit():
    billing = make_national_billing(40)
    for vat_day in (None, 1, 2):
        billing.bill(vat_day, {}, group=5)
    entries = [
        (None, "SUCCESS"),
        (day(1), "FAILED"),
        (day(1), "success"),
        (day(3), "SUCCESS"),
    ]
    for index, (vat_date, status) in enumerate(entries):
        entry = (f"24-{index:07d}", 5, 2, day(9), vat_date, "PERIODIC", status)
        billing.add("audit_rev_ext", entry)
    return billing, [
        (5, 2, "PERIODIC", None, 0, 1, "OK"),
        (5, *FIRST_DAY, 1, 2, "NOT_BOOKED"),
        (5, *SECOND_DAY, 1, 0, "UNREGISTERED"),
        (5, 2, "PERIODIC", day(3), None, 1, "NO_INVOICES"),
    ]


@case
def late_invoice_revenue():
    """A January invoice loaded in the last second of January is still on time."""
    billing = Billing.configured()
    billing.add("billdetails", line("a", 1, 10, "?"), line("a", 1, 5, feed=1))
    load_timestamps = [
        make_timestamp(32, seconds=-1),
        make_timestamp(32),
        make_timestamp(40),
    ]
    billing.add(
        "inv_summary",
        *(invoice("a", 1, 30, loaded_at) for loaded_at in load_timestamps),
    )
    return billing.add("inv_summary", invoice("b", None, 33, make_timestamp(31))), [
        (2, JANUARY, JANUARY, 1, 10, 1),
        (2, JANUARY, FEBRUARY, 2, 20, 10),
        (2, FEBRUARY, JANUARY, 1, 0, -2),
    ]


@case
def configuration_audit():
    billing = Billing.configured().add(
        "revenuecode", *((code, "A code") for code in (1, 3, 4, 5))
    )
    policies = [
        (1, 4, "RE"),
        (1, 3, "RE"),
        (2, 5, "DG"),
        (3, 5, "DS"),
        (4, 6, "RE"),
        (5, 4, "RE"),
    ]
    policies.append(policies[-1])
    billing.add("rev_criteria", *((2, code, "N", *rest) for code, *rest in policies))
    billing.add("discount_rules", (2, None, 2), (3, 1, 2), (3, 2, 2))
    return billing.bill(1, {1: 10, 4: 3}).bill(2, {1: 5}).bill(1, {3: 9}, group=4), [
        (2, 1, "CONFLICTING_POLICY", 2, 15),
        (2, 2, "NO_RULE", 0, 0),
        (2, 2, "UNKNOWN_CODE", 0, 0),
        (2, 3, "CHARGE_NOT_REVENUE", 0, 0),
        (2, 4, "NO_CRITERIA_REGION", 1, 3),
    ]


def make_missing_region_billing() -> Billing:
    billing = (
        make_national_billing(40).code(30, 3, "RE").code(80, 3, "DS", charges=[30])
    )
    for vat_day, region in [
        (1, ...),
        (1, None),
        (1, "North"),
        (2, "North"),
        (1, "north"),
    ]:
        billing.bill(vat_day, {30: 10, 80: -3, 40: 1000}, region=region)
    return billing.bill(1, {40: 1}, region="only national")


@case
def unplaced_accounts():
    return make_missing_region_billing(), [
        (2, "000000", "NO_ATTRIBUTES", None, 7, 1),
        (2, "000001", "NO_REGION", None, 7, 1),
        (2, "000002", "UNMAPPED", "North", 7, 1),
        (2, "000003", "UNMAPPED", "North", 7, 1),
    ]


@case
def unmapped_regions():
    return make_missing_region_billing(), [(2, None, 1, 1, 7), (2, "North", 2, 2, 14)]


@case
def invoice_defaults_as_of():
    """Region 7 overrides region 1 from day 10 through day 20."""
    billing = Billing.configured().variable("CO2_DEFAULTREGION", 1, since=day(5))
    billing.variable("CO2_DEFAULTREGION", 7, since=day(10), until=day(20))
    for vat_day in (4, 9, 10, 20, 21, None):
        billing.bill(vat_day, {})
    return billing, [
        (2, None, None, None, 1, day(4), day(4), False),
        (2, "01", None, None, 2, day(9), day(21), True),
        (2, "07", None, None, 2, day(10), day(20), False),
    ]


@case
def bill_level_discount_attribution():
    """Shares of -1, -4 and -4 leave a -1 remainder for the largest charge; ties go to the lowest code."""
    billing = make_national_billing(1, 2, 3, 4).code(
        80, 5, "DS", charges=[1, 2, 2, 3, 4]
    )
    billing.bill(1, {1: 10, 2: 30, 3: 30, 4: -5, 80: -10}).bill(1, {1: 0, 80: -6})
    return billing, [
        (2, "000000", 1, 80, 1, -1),
        (2, "000000", 1, 80, 2, -5),
        (2, "000000", 1, 80, 3, -4),
        (2, "000001", 1, 80, None, -6),
    ]


@case
def discount_stacking_depth():
    """The general discount is applied last despite having the lowest code; code 82 is not billed."""
    billing = make_national_billing(1, 2, 3).code(70, 5, "DG", charges=[2, 3])
    for code, charges in {81: [1, None], 82: [3], 83: [1, 2], 84: [3, None]}.items():
        billing.code(code, 5, "DS", charges=charges)
    return billing.bill(1, {70: -1, 81: -1, 83: -1, 84: -1}), [
        (*FIRST_DAY, 70, 2, 3),
        (*FIRST_DAY, 81, 0, 1),
        (*FIRST_DAY, 83, 1, 2),
        (*FIRST_DAY, 84, 0, 1),
    ]


@case
def allocate_by_ratio_without_residue():
    """The unrounded shares are 3 1/3 each on day 1, and -5.25, 1.75 and -3.5 on day 2."""
    billing = make_weighted_billing("01", "02", "03").bill(
        1, {1: 1, 2: 1, 3: 1, 20: 10}
    )
    return billing.bill(2, {1: 3, 2: -1, 3: 2, 20: -7}), [
        (*FIRST_DAY, 20, "01", 4),
        (*FIRST_DAY, 20, "02", 3),
        (*FIRST_DAY, 20, "03", 3),
        (*SECOND_DAY, 20, "01", -5),
        (*SECOND_DAY, 20, "02", 2),
        (*SECOND_DAY, 20, "03", -4),
    ]


@case
def ledger_restatement_delta():
    """The day 2 extraction fails because the interim bill contains a code without a policy."""
    billing = make_national_billing(40, 42, 43).add("revenuecode", (41, "No policy"))
    billing.bill(1, {40: 100, 43: 1}).bill(1, {40: 20, 42: 0}, bill_type=3)
    return billing.bill(2, {40: 50}).bill(2, {41: 5}, bill_type=3).bill(
        1, {40: 9}, bill_type=4
    ), [
        (*FIRST_DAY, 40, "00", "CHANGED", 100, 120, 20),
        (*FIRST_DAY, 42, "00", "ADDED", None, 0, 0),
        (*SECOND_DAY, 40, "00", "REMOVED", 50, None, -50),
    ]


@case
def ledger_drill_through():
    """A duplicate summary row doubles the first bill's amounts, except those allocated by account region."""
    billing = make_weighted_billing("01", "02").code(30, 3, "RE")
    billing.bill(1, {1: 150, 20: 5, 30: 8}).bill(1, {2: 100, 30: 4}, region="south")
    billing.bill(1, {30: 1000}, region=...).add(
        "billsummary", billing.rows["billsummary"][0]
    )
    return billing, [
        (*FIRST_DAY, 1, "01", "000000", 1, "SUFFIX", 300, 300.0),
        (*FIRST_DAY, 2, "02", "000001", 1, "SUFFIX", 100, 100.0),
        (*FIRST_DAY, 20, "01", "000000", 1, "RATIO", 10, 7.5),
        (*FIRST_DAY, 20, "02", "000000", 1, "RATIO", 10, 2.5),
        (*FIRST_DAY, 30, "01", "000000", 1, "ACCOUNT", 8, 8.0),
        (*FIRST_DAY, 30, "02", "000001", 1, "ACCOUNT", 4, 4.0),
    ]


@case
def successive_cycle_runs():
    """An invoice loaded exactly at the 1 July midnight cutoff (day 183) is deferred to the October run."""
    billing = make_national_billing(40).bill(1, {40: 10})
    billing.add(
        "inv_summary",
        *(invoice("000000", 1, 1, make_timestamp(n)) for n in (183, 500, 500)),
    )
    return billing, [
        ("24-0000001", 1, *FIRST_DAY, date(2024, 7, 1), "SUCCESS", 10, 1, 10),
        ("24-0000002", 2, *FIRST_DAY, date(2024, 10, 1), "SUCCESS", 10, 1, 10),
        ("25-0000001", 3, *FIRST_DAY, date(2025, 1, 6), "SUCCESS", 20, 1, 20),
    ]


@case
def failure_impact():
    billing = make_national_billing(40).add(
        "revenuecode", (41, "No policy"), (42, "None either")
    )
    return billing.bill(1, {40: 100, 41: 1, 42: 2}).bill(2, {40: 10, 41: 5}).bill(
        3, {40: 1}
    ), [
        (2, 41, "12", 2, 118, 1, 15, day(1)),
        (2, 42, "12", 1, 103, 0, 0, day(1)),
    ]


@case
def uncovered_discounts():
    billing = Billing.configured().code(30, 3, "RE").code(80, 3, "DS", charges=[30])
    billing.bill(1, {30: 50, 80: -1}, region="south").bill(1, {80: -2})
    return billing.bill(1, {80: -4}, region="east").bill(2, {80: -8}), [
        (2, 80, 30, "01", 2, -14)
    ]


@case
def discount_pools():
    """The general discount applies to the balance remaining after the specific discount."""
    billing = (
        make_national_billing(1, 2)
        .code(81, 5, "DS", charges=[1])
        .code(70, 5, "DG", charges=[1, 2])
    )
    return billing.bill(1, {1: 8000, 2: 4000, 81: -4000, 70: -2000}), [
        (*FIRST_DAY, 70, "DG", 8000, 2, -2000, 0.25),
        (*FIRST_DAY, 81, "DS", 8000, 1, -4000, 0.5),
    ]


LARGE_AMOUNT = 5_000_000_000


def make_share_overflow_billing() -> Billing:
    """Build data where a ratio share overflows on day 1 and a discount share on day 2. Day 3 is valid."""
    billing = make_weighted_billing("01", "02").code(70, 5, "DG", charges=[1, 2])
    billing.bill(1, {1: LARGE_AMOUNT, 2: 1 - LARGE_AMOUNT, 20: LARGE_AMOUNT}).bill(
        2, {1: 1, 2: -LARGE_AMOUNT, 70: -LARGE_AMOUNT}
    )
    return billing.bill(3, {1: 9})


@case
def extraction_failure_log():
    overflow_error = ("OVERFLOW", "a share or a sum is too large to be booked")
    return make_share_overflow_billing(), [
        (*FIRST_DAY, 20, *overflow_error),
        (*SECOND_DAY, 70, *overflow_error),
    ]


@case
def run_summary():
    return make_share_overflow_billing(), [
        (2, "FAILED", 2, 0, 2 - LARGE_AMOUNT, 4, 2 - LARGE_AMOUNT, True),
        (2, "SUCCESS", 1, 0, 9, 1, 9, True),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since query planning dominates runtime on small tables."""

    def run_query(name, data_dir):
        return collect_sorted_rows(
            discover_queries()[name](spark, CASES[name]()[0].save(data_dir))
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name]()[1]
