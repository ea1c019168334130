"""Allocate revenue and account-region discounts to sales regions.

An :class:`AllocationRule` defines the placements and failure conditions of a routed code as
column expressions. :func:`build_postings` applies all rules in one pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import ShareFunction, booked_share, share_overflows
from ledgerfold.functions.wide import WIDE_DECIMAL, try_cast_bigint
from ledgerfold.keys import BOOK_KEY, CELL_KEY, CELL_AMOUNT_COLUMNS
from ledgerfold.operators.configuration import criteria_region
from ledgerfold.operators.failures import FailureReason

#: The region for national revenue, and the fallback for criteria with no configured region.
NATIONAL_REGION = "00"
UNCONFIGURED_REGION = "0"

#: SQL predicates for postings that add revenue to a cell and postings that offset a cell.
IS_REVENUE_POSTING = "revenue_type = 'RE' AND posted_mny IS NOT NULL"
IS_OFFSET_POSTING = "route = 'ACCOUNT_DISCOUNT' AND posted_mny IS NOT NULL"


class AllocationRule(NamedTuple):
    routes: tuple[str, ...]
    #: An array of (region_code, account_region if the rule uses it, posted_mny).
    placements: Column
    #: The failure reason, or null on success. A failed code has no placements.
    failure: Column


def allocate_to_single_region() -> AllocationRule:
    """Allocate the full amount to one region: from the code's name, national, or configured."""
    region = (
        F.when(F.expr("route = 'SUFFIX'"), F.col("name_region"))
        .when(F.expr("route = 'NATIONAL'"), NATIONAL_REGION)
        .otherwise(F.coalesce(criteria_region(), F.lit(UNCONFIGURED_REGION)))
    )
    placements = F.array(_placement(region, F.col("orig_revenue_mny")))
    return AllocationRule(
        ("SUFFIX", "NATIONAL", "CRITERIA"), placements, F.expr("string(NULL)")
    )


def by_ratio(share: ShareFunction = booked_share) -> AllocationRule:
    """In proportion to the extraction's weights; without any, all to the default region."""
    amount = F.col("orig_revenue_mny")
    total = F.col("total_mny")
    shares = F.transform(
        "weights",
        lambda w: _placement(w["region_code"], share(w["region_mny"], total, amount)),
    )
    default = F.array(_placement(F.col("ratio_region"), amount))
    overflows = F.exists(
        "weights", lambda w: share_overflows(w["region_mny"], total, amount)
    )
    failure = (
        F.when(total == 0, FailureReason.ZERO_BASE)
        .when(
            total.isNull() & F.isnull("ratio_region"), FailureReason.NO_DEFAULT_REGION
        )
        .when(overflows, FailureReason.OUT_OF_RANGE)
    )
    return AllocationRule(
        ("RATIO",), F.when(total.isNull(), default).otherwise(shares), failure
    )


def by_account_region() -> AllocationRule:
    """Allocate revenue to the sales regions of the billed accounts."""
    failure = F.expr(
        f"""
        CASE WHEN has_unmapped THEN '{FailureReason.REVENUE_UNMAPPED}'
             WHEN size(account_regions) = 0 THEN '{FailureReason.REVENUE_WITHOUT_ACCOUNTS}' END"""
    )
    return AllocationRule(("ACCOUNT",), F.col("account_regions"), failure)


def allocate_discount_by_account_region() -> AllocationRule:
    """Apply a discount to its single charge code in the discounted accounts' sales regions."""
    failure = F.expr(
        f"""
        CASE WHEN has_unmapped THEN '{FailureReason.DISCOUNT_UNMAPPED}'
             WHEN size(account_regions) = 0 THEN '{FailureReason.DISCOUNT_WITHOUT_ACCOUNTS}'
             WHEN get(charge_codes, 0) IS NULL THEN '{FailureReason.NO_CHARGE_CODE}' END"""
    )
    return AllocationRule(("ACCOUNT_DISCOUNT",), F.col("account_regions"), failure)


@cache
def all_rules(share: ShareFunction = booked_share) -> tuple[AllocationRule, ...]:
    return (
        allocate_to_single_region(),
        by_ratio(share),
        by_account_region(),
        allocate_discount_by_account_region(),
    )


def build_postings(
    routed_codes: DataFrame, rules: Sequence[AllocationRule]
) -> DataFrame:
    """Return one row per code and placement, with ``posted_mny`` for the target cell.

    The cell is keyed by (``charge_code_id``, region). A code with no placements keeps one row with
    no cell and its ``failure``, if any. ``leads_code`` is true for exactly one row per code.
    """
    route = F.col("route")
    failure = F.when(route == "UNKNOWN", FailureReason.UNKNOWN_ROUTE)
    placements = F.when(F.col("failure").isNotNull(), None)
    for rule in rules:
        matches_route = route.isin(*rule.routes)
        failure = failure.when(matches_route, rule.failure)
        placements = placements.when(matches_route, rule.placements)
    return (
        routed_codes.withColumn("failure", failure)
        .select("*", F.posexplode_outer(placements).alias("position", "placement"))
        .selectExpr(
            "* EXCEPT (position, placement)",
            "placement.*",
            "nvl(position, 0) = 0 AS leads_code",
            """CASE route WHEN 'ACCOUNT_DISCOUNT' THEN get(charge_codes, 0)
                          ELSE revenue_code_id END AS charge_code_id""",
        )
    )


def build_gross_cells(postings: DataFrame) -> DataFrame:
    """Aggregate revenue postings into cells, with all three amounts set to the gross total."""
    return (
        postings.filter(IS_REVENUE_POSTING)
        .groupBy(*BOOK_KEY, *CELL_KEY)
        .agg(
            *(
                F.expr(f"sum(posted_mny) AS {amount_col}")
                for amount_col in CELL_AMOUNT_COLUMNS
            )
        )
    )


def with_balances(postings: DataFrame) -> DataFrame:
    """Add the ``gross_mny`` of each posting's cell and its ``balance_mny`` after all postings.

    Only revenue creates a cell. A discount with no matching cell is uncovered: both columns are
    null and its amount is left to reconciliation. A balance that overflows 64 bits is null and
    fails the book during reconciliation.
    """
    cell_window = f"(PARTITION BY {', '.join(BOOK_KEY)}, charge_code_id, region_code)"
    gross = f"sum(if(revenue_type = 'RE', posted_mny, NULL)) OVER {cell_window}"
    balance = try_cast_bigint(
        f"sum(CAST(posted_mny AS {WIDE_DECIMAL})) OVER {cell_window}"
    )
    return postings.selectExpr(
        "*",
        f"{gross} AS gross_mny",
        f"if({gross} IS NULL, NULL, {balance}) AS balance_mny",
    )


def account_region_discounts(postings_with_balances: DataFrame) -> DataFrame:
    """Select the offsets from :func:`with_balances`, one per discount code and account region."""
    return postings_with_balances.filter(IS_OFFSET_POSTING).selectExpr(
        *BOOK_KEY,
        "revenue_code_id AS discount_code_id",
        "account_region",
        "charge_code_id",
        "region_code",
        "posted_mny AS discount_mny",
        "gross_mny IS NOT NULL AS covered",
        "balance_mny",
    )


def find_uncovered_discounts(postings_with_balances: DataFrame) -> DataFrame:
    """Aggregate offsets with no matching charge cell by company, discount and sales region."""
    return (
        account_region_discounts(postings_with_balances)
        .filter("NOT covered")
        .groupBy("invoicing_co_id", "discount_code_id", "charge_code_id", "region_code")
        .agg(
            F.expr("count(DISTINCT bill_type_name, vat_date) AS extraction_count"),
            F.expr("sum(discount_mny) AS discount_mny"),
        )
    )


def _placement(region: Column, amount: Column) -> Column:
    null_account_region = F.expr("string(NULL) AS account_region")
    return F.struct(
        region.alias("region_code"), null_account_region, amount.alias("posted_mny")
    )
