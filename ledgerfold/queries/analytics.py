"""Queries on billed revenue over time and across accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.queries.common import Source, resolve_plan
from ledgerfold.reports import management, sketches


def monthly_code_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per company and code, with prior-month and year-to-date totals."""
    return management.compute_code_trend(resolve_plan(spark, source))


def top_accounts_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten accounts by revenue for each company and sales region."""
    return management.get_top_accounts(resolve_plan(spark, source))


def account_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each company's accounts by revenue and classify them by cumulative share."""
    account_revenue = management.aggregate_account_revenue(resolve_plan(spark, source))
    return management.compute_revenue_concentration(account_revenue)


def recurring_revenue_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Split monthly recurring revenue changes into new, churn, expansion and contraction."""
    return management.compute_recurring_movement(resolve_plan(spark, source))


def approx_billed_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct account count per revenue code, by month and overall."""
    return sketches.estimate_distinct_accounts(resolve_plan(spark, source).lines())


def approx_bill_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate bill amount quantiles per company, class and month."""
    return sketches.estimate_bill_amount_quantiles(resolve_plan(spark, source))


def approx_heavy_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.5% of a month's bill lines."""
    return sketches.find_heavy_hitter_accounts(
        resolve_plan(spark, source).tables["billdetails"]
    )
