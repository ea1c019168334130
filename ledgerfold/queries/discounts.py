"""Queries on discounts and their effect on the regional cells."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import allocation, books, proration
from ledgerfold.queries.common import Source, resolve_plan
from ledgerfold.reports import discount_analysis


def account_region_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return discounts offset against their charge by account region, with a ``covered`` flag."""
    postings = allocation.with_balances(resolve_plan(spark, source).source_postings())
    return allocation.account_region_discounts(postings).drop("scope")


def uncovered_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find discounts left unallocated because their charge was not billed in the same region."""
    postings = allocation.with_balances(resolve_plan(spark, source).source_postings())
    return allocation.find_uncovered_discounts(postings)


def discount_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prorated discount's rate and its revenue pool at the time it was applied."""
    return proration.compute_discount_pools(
        resolve_plan(spark, source).source_books()
    ).drop("scope")


def prorated_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prorated discount's share per cell, with the pool and remaining balance."""
    books_df = resolve_plan(spark, source).source_books()
    return books.entries(books_df, "shares").drop("scope", "cell_created")


def adjustment_pair_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the adjustment discount, applied in full to each of its cells; it may create one."""
    books_df = resolve_plan(spark, source).source_books()
    shares = proration.get_adjustment_shares(books_df)
    return shares.drop("scope", "revenue_type", "pool_mny", "balance_mny")


def region_cells_after_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return unreconciled cell amounts: gross, after specific and after general discounts."""
    books_df = resolve_plan(spark, source).source_books()
    return books.entries(books_df, "cells").drop("scope", "discount_codes")


def discount_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount deducted per discount, charge and region."""
    books_df = resolve_plan(spark, source).source_books()
    return books.build_discount_trail(books_df).drop("scope", "balance_mny")


def over_discount_warnings(spark: SparkSession, source: Source) -> DataFrame:
    """Find discounts that leave a cell with a negative balance. They are still booked."""
    return books.find_over_discounts(resolve_plan(spark, source).source_books()).drop(
        "scope"
    )


def discount_stacking_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prorated discount's stacking depth, to identify order-dependent results."""
    return proration.compute_stacking_depth(
        resolve_plan(spark, source).source_routes()
    ).drop("scope")


def discount_rule_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of codes linked by discount rules, with their pending revenue."""
    return discount_analysis.find_rule_families(resolve_plan(spark, source))


def bill_level_discount_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each discount on a pending bill to the customer charges it reduced."""
    return discount_analysis.attribute_discounts_within_bills(
        resolve_plan(spark, source)
    )
