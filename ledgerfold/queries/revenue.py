"""Queries that summarise and validate revenue pending extraction."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators import invoices, lines, revenue
from ledgerfold.operators.configuration import POLICY_COLUMNS
from ledgerfold.queries.common import Source, resolve_plan
from ledgerfold.reports import configuration_checks
from ledgerfold.runtime import materialise_as_parquet


def extraction_list(spark: SparkSession, source: Source) -> DataFrame:
    """Count pending invoices per company, bill class and VAT date."""
    bills = resolve_plan(spark, source).source_bills()
    return invoices.extraction_list(bills).select(*EXTRACTION_KEY, "invoice_count")


def billed_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return every bill line the run extracts, with its extraction key and numeric revenue code."""
    plan = resolve_plan(spark, source)
    return lines.replicate_billed_lines(plan.tagged_lines(plan.source_bills())).drop(
        "scope"
    )


def revenue_by_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed revenue per extraction and code, with the company's allocation policy."""
    plan = resolve_plan(spark, source)
    code_revenue = plan.classified(
        revenue.try_aggregate_code_revenue(plan.tagged_lines(plan.source_bills()))
    )
    code_cols = ("revenue_code_id", "revenue_code_name")
    return code_revenue.select(
        *EXTRACTION_KEY, *code_cols, "orig_revenue_mny", "has_policy", *POLICY_COLUMNS
    )


def extraction_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice, line and code counts and revenue per extraction, even if it has no lines."""
    plan = resolve_plan(spark, source)
    bills = materialise_as_parquet(plan.source_bills(), "bills")
    code_revenue = revenue.try_aggregate_code_revenue(plan.tagged_lines(bills))
    return revenue.compute_extraction_totals(
        invoices.extraction_list(bills), code_revenue
    ).drop("scope")


def extraction_headroom(spark: SparkSession, source: Source) -> DataFrame:
    """Return each extraction's headroom before its amounts overflow 64 bits and it fails."""
    plan = resolve_plan(spark, source)
    return revenue.headroom(plan.slices(plan.source_bills())).drop("scope")


def extraction_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each extraction's upper bound on cells and shares, and whether it needs paging."""
    plan = resolve_plan(spark, source)
    return plan.book_widths(plan.slices(plan.source_bills())).drop("scope")


def revenue_by_account_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each code's revenue by account region, with the mapped sales region."""
    plan = resolve_plan(spark, source)
    slices = plan.slices(plan.source_bills(), split_all=True)
    return (
        revenue.with_sales_region(slices, plan.lookups.sales_regions)
        .filter("regional_mny IS NOT NULL OR billed_mny IS NULL")
        .withColumnRenamed("regional_mny", "revenue_mny")
        .select(
            *EXTRACTION_KEY,
            "revenue_code_id",
            "account_region",
            "sales_region_id",
            "revenue_mny"
        )
    )


def unclassified_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Find billed codes without a policy. Each causes its extraction to fail."""
    return configuration_checks.find_unclassified_revenue(resolve_plan(spark, source))


def region_breakdown_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find billed codes whose name is missing a required sales region."""
    return configuration_checks.find_misnamed_codes(resolve_plan(spark, source))


def single_charge_rule_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find extractions that bill an account-region discount with more than one charge rule."""
    return configuration_checks.find_ambiguous_discounts(resolve_plan(spark, source))


def company_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's default region and default cell as of the run date."""
    return resolve_plan(spark, source).lookups.company_defaults()
