"""Lookups from the configuration tables.

The tables contain duplicate and conflicting rows. Each lookup resolves them deterministically to
one row per key, so joins never duplicate amounts and results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.codes import leading_integer, region_text, translate
from ledgerfold.operators.failures import FailureReason
from ledgerfold.settings import VariableNames

POLICY_COLUMNS = ("derive_ratio_use", "region_criteria", "revenue_type")
DEFAULT_COLUMNS = ("ratio_region", "plug_code_id", "plug_region")


def policies(rev_criteria: DataFrame) -> DataFrame:
    """Keep the first policy per company and code by criteria, type and ratio flag, nulls last."""
    rank = F.expr("""
        row_number() OVER (
            PARTITION BY invoicing_co_id, revenue_code_id
            ORDER BY region_criteria NULLS LAST, revenue_type NULLS LAST,
                     derive_ratio_use NULLS LAST)""")
    return (
        rev_criteria.withColumn("rank", rank)
        .filter("rank = 1")
        .selectExpr(
            "invoicing_co_id", "revenue_code_id", "true AS has_policy", *POLICY_COLUMNS
        )
    )


def discount_links(discount_rules: DataFrame) -> DataFrame:
    """Build a bidirectional lookup of discount rules per company and code.

    ``charge_codes`` are the codes it offsets, through ``rule_count`` rules; ``discount_codes``
    are the codes that offset it. ``is_discount`` is true even if its only rule has no charge code.
    """
    return (
        discount_rules.selectExpr(
            "invoicing_co_id",
            """stack(2, discount_revenue_code_id, charge_revenue_code_id, NULL,
                        charge_revenue_code_id, NULL, discount_revenue_code_id)
               AS (revenue_code_id, charge, discount)""",
        )
        .groupBy("invoicing_co_id", "revenue_code_id")
        .agg(
            F.expr("collect_set(charge) AS charge_codes"),
            F.expr("count(charge) AS rule_count"),
            F.expr("collect_set(discount) AS discount_codes"),
            F.expr("any(discount IS NULL) AS is_discount"),
        )
    )


def company_regions(regions: DataFrame) -> DataFrame:
    """Collect each company's regular ``sales_regions`` and its revenue ``criteria_regions``."""
    return (
        regions.filter("region_id IS NOT NULL")
        .groupBy("invoicing_co_id")
        .agg(
            F.expr(
                "collect_set(if(region_criteria IS NULL, region_id, NULL)) AS sales_regions"
            ),
            F.expr("""
                sort_array(collect_set(struct(region_criteria, region_id))
                           FILTER (WHERE revenue_type = 'RE' AND region_criteria IS NOT NULL))
                AS criteria_regions"""),
        )
    )


def criteria_region() -> Column:
    """Return the lowest region in :func:`company_regions` matching the row's criteria, or null."""
    return F.expr(
        "get(filter(criteria_regions, r -> r.region_criteria = region_criteria), 0).region_id"
    )


def sales_regions(region_map: DataFrame) -> DataFrame:
    """Return the lowest mapped ``sales_region_id`` per company and ``account_region``."""
    return (
        region_map.withColumnRenamed("region_code", "account_region")
        .groupBy("invoicing_co_id", "account_region")
        .agg(F.expr("min(sales_region_id) AS sales_region_id"))
    )


def with_defaults(
    companies: DataFrame, variables: DataFrame, as_of_date: Column, names: VariableNames
) -> DataFrame:
    """Add the :data:`DEFAULT_COLUMNS` in effect on ``as_of_date``.

    ``companies`` must contain distinct rows with an ``invoicing_co_id``. ``ratio_region`` receives
    ratio revenue when an extraction has no weights; the cell (``plug_code_id``, ``plug_region``)
    receives its reconciliation difference. If several values are in effect, the one with the
    latest effective date is used, with ties broken by the lowest value.
    """
    company_id = F.col("invoicing_co_id")
    setting_variables = F.array(
        F.coalesce(
            translate(company_id, names.ratio_region),
            F.lit(names.ratio_region_of_others),
        ),
        translate(company_id, names.plug_code),
        translate(company_id, names.plug_region),
    )
    exploded_settings = F.explode(
        F.map_from_arrays(F.lit(list(DEFAULT_COLUMNS)), setting_variables)
    )
    value_history = variables.filter(F.col("module") == names.module).filter(
        "integer_value IS NOT NULL"
    )
    is_effective = F.expr(
        "name = variable AND day BETWEEN effective_date AND nvl(expired_date, day)"
    )

    def resolve_setting(setting: str) -> Column:
        return F.expr(f"""
            min_by(integer_value, struct(-unix_date(effective_date), integer_value))
            FILTER (WHERE setting = '{setting}')""")

    return (
        companies.select(
            "*", as_of_date.alias("day"), exploded_settings.alias("setting", "variable")
        )
        .join(value_history, is_effective, "left")
        .groupBy(*companies.columns)
        .agg(
            region_text(resolve_setting("ratio_region")).alias("ratio_region"),
            resolve_setting("plug_code_id").alias("plug_code_id"),
            region_text(resolve_setting("plug_region")).alias("plug_region"),
        )
    )


def adjustment_pair(variables: DataFrame, names: VariableNames) -> Column:
    """Return the adjustment discount and its charge code as a struct that is constant across rows.

    Uses the latest setting, whether or not it is in effect. If there is no valid setting,
    ``fault`` holds the failure reason for prorated discounts.
    """
    code_strings = F.split("string_value", ",", 2)
    setting = (
        variables.filter(F.col("module") == names.module)
        .filter(F.col("name") == names.adjustment_pair)
        .orderBy(F.desc_nulls_last("effective_date"), F.asc_nulls_last("string_value"))
        .limit(1)
        .select(F.struct(F.transform(code_strings, leading_integer).alias("codes")))
        .scalar()
    )
    codes = setting["codes"]
    return F.struct(
        F.get(codes, 0).alias("discount_code_id"),
        F.get(codes, 1).alias("charge_code_id"),
        F.when(setting.isNull(), FailureReason.NO_ADJUSTMENT_PAIR)
        .when(~F.array_size(codes).eqNullSafe(2), FailureReason.BAD_ADJUSTMENT_PAIR)
        .alias("fault"),
    )
