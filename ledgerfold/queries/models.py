"""Forecasts, scores and suggestions from models trained on the billing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.models import (
    anomalies,
    forecast,
    policies,
    regions,
    segments,
    termination,
)
from ledgerfold.queries.common import Source, resolve_plan

LAST_QUARTER = date(2024, 10, 1)


def revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual revenue per code for the latest month."""
    return forecast.forecast_revenue(resolve_plan(spark, source).lines())


def bill_amount_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each bill's anomaly score relative to its account and flag the top 1%."""
    return anomalies.score_bills(resolve_plan(spark, source).tables["billdetails"])


def termination_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each open account's risk of a final bill in Q4, as of the start of that quarter."""
    return termination.predict_termination_risk(
        resolve_plan(spark, source).tables, LAST_QUARTER
    )


def missing_region_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each account's sales region from the billing patterns of other accounts."""
    return regions.predict_regions(resolve_plan(spark, source))


def account_revenue_mix_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts into five segments by billed product mix."""
    return segments.segment_accounts(resolve_plan(spark, source))


def policy_suggestion(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest an allocation policy for each company's billed codes that lack one."""
    return policies.suggest_policies(resolve_plan(spark, source))
