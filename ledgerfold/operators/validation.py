"""Validation checks that an extraction's classified codes must pass before allocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.codes import region_in_name
from ledgerfold.keys import BOOK_KEY, COMPANY_CODE_KEY
from ledgerfold.operators.failures import FailureReason

#: A regional code's name is this prefix, eight characters for the product and two for the region.
REGIONAL_PREFIX = "ET"
REGIONAL_NAME_LENGTH = 12

HAS_REGIONAL_PREFIX = f"startswith(revenue_code_name, '{REGIONAL_PREFIX}')"
HAS_REGIONAL_LENGTH = f"length(revenue_code_name) = {REGIONAL_NAME_LENGTH}"
HAS_REGIONAL_NAME = f"{HAS_REGIONAL_PREFIX} AND {HAS_REGIONAL_LENGTH}"


def check_regional_names(codes: DataFrame, company_regions: DataFrame) -> DataFrame:
    """Set ``bad_name`` on codes that require a valid regional name but do not have one.

    This applies to codes that determine the regional weights or are booked to the region in their
    name. ``bad_prefix``, ``bad_length`` and ``bad_region`` indicate which check failed.
    """
    return (
        codes.join(company_regions, "invoicing_co_id", "left")
        .withColumn("name_region", region_in_name(F.col("revenue_code_name")))
        .selectExpr(
            "*",
            f"NOT {HAS_REGIONAL_PREFIX} AS bad_prefix",
            f"NOT {HAS_REGIONAL_LENGTH} AS bad_length",
            "array_contains(sales_regions, name_region) IS NOT TRUE AS bad_region",
        )
        .selectExpr(
            "*",
            """(derive_ratio_use <=> 'Y' OR region_criteria <=> 1 AND revenue_type <=> 'RE')
               AND (bad_prefix OR bad_length OR bad_region) AS bad_name""",
        )
    )


def check_charge_rules(codes: DataFrame, discount_links: DataFrame) -> DataFrame:
    """Set ``many_charges`` on account-region discounts with multiple rules, counting duplicates."""
    return codes.join(discount_links, list(COMPANY_CODE_KEY), "left").selectExpr(
        "*",
        "(region_criteria = 3 AND revenue_type = 'DS' AND rule_count > 1) IS TRUE AS many_charges",
    )


def collect_charge_rule_violations(checked_codes: DataFrame) -> DataFrame:
    """Collect the codes flagged by :func:`check_charge_rules` into one string per extraction."""
    return (
        checked_codes.filter("many_charges")
        .groupBy(*BOOK_KEY)
        .agg(
            F.expr("""
                array_join(CAST(sort_array(collect_list(revenue_code_id)) AS array<string>), ', ')
                AS discount_codes"""),
            F.expr("count(*) AS code_count"),
        )
    )


def validate(checked_codes: DataFrame) -> DataFrame:
    """Add ``violations`` per code and ``is_valid`` per extraction, after both checks have run.

    An extraction is also invalid if the range check set its amounts to null.
    """
    all_codes_valid = F.expr(
        """
        every(has_policy AND NOT bad_name AND NOT many_charges AND orig_revenue_mny IS NOT NULL)"""
    )
    violations = F.expr(f"""
        concat(if(has_policy, array(), array('{FailureReason.NO_POLICY}')),
               if(bad_name, array('{FailureReason.BAD_NAME}'), array()),
               if(many_charges, array('{FailureReason.MANY_CHARGES}'), array()))""")
    return checked_codes.withColumns(
        {
            "is_valid": all_codes_valid.over(Window.partitionBy(*BOOK_KEY)),
            "violations": violations,
        }
    )
