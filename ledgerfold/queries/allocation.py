"""Queries on the allocation of gross revenue to sales regions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.keys import CELL_KEY, EXTRACTION_KEY
from ledgerfold.operators import allocation, ratios
from ledgerfold.queries.common import Source, resolve_plan


def revenue_code_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billed code's allocation rule and processing order, for valid extractions."""
    routes = resolve_plan(spark, source).source_routes().filter("is_valid")
    return routes.select(
        *EXTRACTION_KEY, "revenue_code_id", "route", "step", "orig_revenue_mny"
    )


def ratio_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return each extraction's regional weights, derived from the codes flagged for ratio use."""
    return ratios.explode_weights(resolve_plan(spark, source).source_routes()).drop(
        "scope"
    )


def allocate_whole_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate codes in full to the region in their name, the national or a configured region."""
    routes = resolve_plan(spark, source).source_routes()
    postings = allocation.build_postings(
        routes, [allocation.allocate_to_single_region()]
    )
    return postings.filter(allocation.IS_REVENUE_POSTING).selectExpr(
        *EXTRACTION_KEY,
        "revenue_code_id",
        "route",
        "region_code",
        "posted_mny AS orig_revenue_mny"
    )


def allocate_by_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate codes by regional weights, or to one region (``defaulted``) if there are none."""
    plan = resolve_plan(spark, source)
    routes = plan.with_company_settings(plan.source_routes())
    postings = allocation.build_postings(routes, [allocation.by_ratio()])
    return postings.filter(allocation.IS_REVENUE_POSTING).selectExpr(
        *EXTRACTION_KEY,
        *CELL_KEY,
        "posted_mny AS orig_revenue_mny",
        "total_mny IS NULL AS defaulted"
    )


def allocate_by_account_region(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate codes to the sales regions of the billed accounts."""
    plan = resolve_plan(spark, source)
    routes = plan.routed(plan.regional_codes(plan.slices(plan.source_bills())))
    cells = allocation.build_gross_cells(
        allocation.build_postings(routes, [allocation.by_account_region()])
    )
    return cells.select(*EXTRACTION_KEY, *CELL_KEY, "orig_revenue_mny")


def region_cells_before_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross regional revenue, combining the cells from all allocation rules."""
    return allocation.build_gross_cells(
        resolve_plan(spark, source).source_postings()
    ).drop("scope")


def rounding_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ratio code's error from rounding to cents and from floating-point arithmetic."""
    return ratios.compute_rounding_drift(
        resolve_plan(spark, source).source_routes()
    ).drop("scope")


def allocate_by_ratio_without_residue(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate ratio codes by the largest remainder method, leaving no residual to reconcile."""
    routes = resolve_plan(spark, source).source_routes()
    return ratios.split_by_largest_remainder(routes).drop("scope")
