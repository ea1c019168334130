"""Quality checks on billing data and configuration, to run before or after an extraction."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.queries.common import Source, resolve_plan
from ledgerfold.reports import audit_sample, completeness, configuration_checks, profile


def source_tables_load(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all source table schemas and count rows, nulls and duplicate keys."""
    return profile.profile_tables(resolve_plan(spark, source).tables)


def configuration_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find misconfigured policies and discount rules, with the pending revenue each affects."""
    return configuration_checks.audit_configuration(resolve_plan(spark, source))


def unplaced_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts whose missing or unmapped region blocks the allocation of pending revenue."""
    return configuration_checks.find_unmapped_accounts(resolve_plan(spark, source))


def unmapped_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Find account regions that a company must map before its pending revenue can be booked."""
    return configuration_checks.find_unmapped_regions(resolve_plan(spark, source))


def invoice_defaults_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the defaults as of each invoice's VAT date, showing where the run's would differ."""
    return configuration_checks.get_defaults_by_vat_date(resolve_plan(spark, source))


def revenue_leakage_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each month's bill lines as pending extraction or by the filter that drops them."""
    return completeness.build_leakage_waterfall(resolve_plan(spark, source))


def bill_invoice_match(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills whose lines, bill row or invoice are missing or duplicated."""
    return completeness.find_three_way_mismatches(resolve_plan(spark, source).tables)


def repeated_bill_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate bill and invoice rows inflate each extraction."""
    return completeness.compute_duplicate_inflation(resolve_plan(spark, source))


def register_invoice_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the register with the claimed invoices to find those that were never booked."""
    plan = resolve_plan(spark, source)
    return completeness.audit_register(
        plan.claimed_bills(), plan.tables["audit_rev_ext"]
    )


def late_invoice_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise revenue by VAT month and arrival month."""
    return completeness.summarise_late_invoices(resolve_plan(spark, source))


def bill_sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each account's bill sequence and the orphaned lines within them."""
    return completeness.find_sequence_gaps(resolve_plan(spark, source).tables)


def monetary_unit_audit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a reproducible audit sample of bills, with probability proportional to amount."""
    tables = resolve_plan(spark, source).tables
    return audit_sample.draw_monetary_unit_sample(tables["billdetails"])
