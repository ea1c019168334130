"""Build books: one row per extraction with its codes, cells, discounts and failures as arrays.

Prorated discounts must be applied sequentially, and reconciliation needs the result of all of
them, so these final steps operate on the book. Its size is bounded by the configuration (codes,
sales regions, mapped account regions and discount rules), not by the billing data: an
extraction with a billion bill lines has no larger a book than one that bills each code once in
each region.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.wide import checked_sum
from ledgerfold.keys import BOOK_KEY
from ledgerfold.operators.allocation import IS_OFFSET_POSTING, IS_REVENUE_POSTING
from ledgerfold.operators.configuration import POLICY_COLUMNS
from ledgerfold.operators.failures import FailureReason, describe_reason

_BOOK_AGGREGATIONS = {
    "billed_mny": "sum(orig_revenue_mny) FILTER (WHERE leads_code)",
    "codes": f"""
        collect_list(struct(revenue_code_id, revenue_code_name, orig_revenue_mny,
                            {", ".join(POLICY_COLUMNS)}, route))
        FILTER (WHERE leads_code AND has_policy)""",
    "weights": "collect_set(weight) FILTER (WHERE is_valid)",
    "cells": f"""
        collect_set(struct(revenue_code_id, region_code, gross_mny AS orig_revenue_mny,
                           balance_mny AS post_specified_mny, balance_mny AS post_general_mny,
                           nvl(discount_codes, array()) AS discount_codes))
        FILTER (WHERE {IS_REVENUE_POSTING})""",
    "offsets": f"""
        collect_list(struct(revenue_code_id AS discount_code_id, charge_code_id, region_code,
                            revenue_type, bigint(NULL) AS pool_mny, posted_mny AS discount_mny,
                            balance_mny, false AS cell_created))
        FILTER (WHERE {IS_OFFSET_POSTING})""",
    "discounts": """
        sort_array(collect_list(struct(revenue_type = 'DG' AS is_general, revenue_code_id,
                                       revenue_type, orig_revenue_mny AS amount_mny, charge_codes))
                   FILTER (WHERE route = 'PRORATE'))""",
    "failures": f"""concat(
        flatten(collect_list(transform(if(is_valid, array(failure), violations),
                                       reason -> struct(revenue_code_id, reason AS reason)))
                FILTER (WHERE failure IS NOT NULL OR size(violations) > 0)),
        if(any(orig_revenue_mny IS NULL),
           array(struct(bigint(NULL) AS revenue_code_id, '{FailureReason.OUT_OF_RANGE}' AS reason)),
           array()))""",
    "is_valid": "first(is_valid)",
    "adjustment": "first(adjustment)",
    "plug_code_id": "first(plug_code_id)",
    "plug_region": "first(plug_region)",
}


def build_books(
    postings_with_balances: DataFrame, per: Sequence[str] = BOOK_KEY
) -> DataFrame:
    """Aggregate postings into books. Spark prunes the arrays that a query does not read."""
    return postings_with_balances.groupBy(*per).agg(
        *(
            F.expr(f"{agg_expr} AS {name}")
            for name, agg_expr in _BOOK_AGGREGATIONS.items()
        )
    )


def entries(
    books: DataFrame, array_expr: str, key: tuple[str, ...] = BOOK_KEY
) -> DataFrame:
    """Explode a book array into one row per element, keeping the ``key`` columns."""
    return books.selectExpr(*key, f"inline({array_expr})")


def build_discount_trail(
    books: DataFrame, key: tuple[str, ...] = BOOK_KEY
) -> DataFrame:
    """Return every applied account-region or prorated discount with its resulting balance."""
    return entries(books, "concat(offsets, shares)", key).drop(
        "pool_mny", "cell_created"
    )


def find_over_discounts(books: DataFrame) -> DataFrame:
    """Return the discounts that left a negative balance, one row per discount and cell."""
    return (
        build_discount_trail(books)
        .filter("balance_mny < 0")
        .groupBy(*BOOK_KEY, "discount_code_id", "charge_code_id", "region_code")
        .agg(
            F.expr("sum(discount_mny) AS discount_mny"),
            F.expr("min(balance_mny) AS balance_mny"),
        )
    )


def failure_log(books: DataFrame, key: tuple[str, ...] = BOOK_KEY) -> DataFrame:
    """Return one row per extraction, code and reason. Book-level failures have a null code."""
    return entries(books, "failures", key).withColumn(
        "detail", describe_reason(F.col("reason"))
    )


def failure_impact(books: DataFrame) -> DataFrame:
    """Summarize failed extractions by company, code and reason, overall and as the sole cause."""
    return (
        books.selectExpr("*", "size(failures) = 1 AS is_sole", "inline(failures)")
        .groupBy("invoicing_co_id", "revenue_code_id", "reason")
        .agg(
            F.expr("count(*) AS extraction_count"),
            F.expr(f"{checked_sum('billed_mny')} AS held_mny"),
            F.expr("count_if(is_sole) AS sole_count"),
            F.expr(f"{checked_sum('if(is_sole, billed_mny, 0)')} AS sole_mny"),
            F.expr("min(vat_date) AS first_vat_date"),
        )
    )
