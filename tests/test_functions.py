import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerfold.functions import codes, dates, money
from ledgerfold.settings import STANDARD_CLASSES
from tests.billing import make_timestamp
from tests.comparing import collect_sorted_rows
from tests.sequential_ledger import share


@pytest.fixture
def apply(spark):
    """Evaluate a column function on each row, e.g. ``apply(func, "a bigint, b string", rows)``."""

    def evaluate(func, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        df = spark.createDataFrame(
            [(n, *row) for n, row in enumerate(rows)], f"n int, {schema}"
        )
        result_df = df.select("n", func(*map(F.col, df.columns[1:])).alias("value"))
        return [value for _, value in collect_sorted_rows(result_df)]

    return evaluate


QUOTA_SCHEMA = "part bigint, whole bigint, amount bigint"


def generate_random_quotas(magnitudes):
    rng = random.Random(3)
    quotas = []
    for _ in range(3000):
        magnitude = rng.choice(magnitudes)
        whole = rng.randrange(1, magnitude) * rng.choice([1, -1])
        part = rng.randrange(-abs(whole), 2 * abs(whole))
        quotas.append((part, whole, rng.randrange(-magnitude, magnitude)))
    return quotas


def test_booked_share_rounds_up_above_four_tenths_of_a_cent(apply):
    cases = {
        (1, 1, 100_114): 100_110,
        (1, 1, 100_115): 100_120,
        (1, 10, 1_001_141): 100_120,
        (1, 1, -100_115): -100_110,
        (1, 1, -100_116): -100_120,
        (0, 7, 500): 0,
        (1, 1, 2010): 2009,
    }
    assert apply(money.booked_share, QUOTA_SCHEMA, cases) == list(cases.values())


def test_booked_share_matches_floating_point_reference(apply):
    quotas = generate_random_quotas([10, 10**4, 10**9, 10**15])
    assert apply(money.booked_share, QUOTA_SCHEMA, quotas) == [
        share(*quota) for quota in quotas
    ]


def test_exact_shares_match_rational_arithmetic_beyond_64_bits(apply):
    quotas = generate_random_quotas([10, 10**4, 2**61])
    functions = (
        money.truncated_share,
        money.floor_share,
        money.share_remainder,
        money.exact_share,
    )
    expected = []
    for part, whole, amount in quotas:
        exact = Fraction(part * amount, whole)
        rounded_to_cent = 10 * math.ceil(exact / 10 - Fraction(2, 5))
        expected.append(
            [int(exact), math.floor(exact), exact % 1 * abs(whole), rounded_to_cent]
        )
    assert (
        apply(
            lambda *cols: F.array(*(f(*cols) for f in functions)), QUOTA_SCHEMA, quotas
        )
        == expected
    )


def test_currency_text(apply):
    cases = {
        0: "0.000",
        -50: "-0.050",
        1_234_000: "1234.000",
        -(2**63): "-9223372036854775.808",
    }
    assert apply(money.currency_text, "money bigint", cases) == list(cases.values())


def test_revenue_code_accepts_only_ascii_digits_with_optional_space_padding(apply):
    cases = {"0112": 112, "  7 ": 7, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys([None, "", " ", "X1", "-1", "+1", "1.0", "1 2", "0" * 19])
    cases |= dict.fromkeys(["7\n", "\t7", "٧"])
    assert apply(codes.revenue_code, "text string", cases) == list(cases.values())


def test_leading_integer(apply):
    cases = {
        "152": 152,
        "  -04 (old)": -4,
        "+7,8": 7,
        "": 0,
        "x1": 0,
        "- 1": 0,
        "9" * 20: None,
    }
    assert apply(codes.leading_integer, "text string", cases) == list(cases.values())


def test_region_text_zero_pads_without_truncating(apply):
    cases = {0: "00", 7: "07", 100: "100", -5: "-05", -12: "-12", None: None}
    assert apply(codes.region_text, "number bigint", cases) == list(cases.values())


def test_region_in_name(apply):
    cases = {"ETPRODUCTS07": "07", "a📶é": "📶é", "7": None}
    assert apply(codes.region_in_name, "name string", cases) == list(cases.values())


def test_bill_class(apply):
    classes = apply(
        lambda t: codes.bill_class(t, STANDARD_CLASSES), "t int", [3, 7, 2, None]
    )
    assert classes == ["PERIODIC", "TERMINATION", None, None]


def test_timestamp_truncation_uses_utc_before_and_after_epoch(apply):
    before_epoch = make_timestamp() - timedelta(days=19723, microseconds=1)
    timestamps = [make_timestamp(32), make_timestamp(32, microseconds=-1), before_epoch]
    assert apply(dates.utc_month, "t timestamp", timestamps) == [
        date(2024, 2, 1),
        date(2024, 1, 1),
        date(1969, 12, 1),
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert apply(dates.utc_hour, "t timestamp", timestamps) == expected_hours
