"""Reports on codes linked by discount rules and on bill-level discount attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.money import truncated_share
from ledgerfold.keys import BILL_KEY, COMPANY_CODE_KEY
from ledgerfold.operators.components import connected_components
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import materialise_as_parquet


def find_rule_families(plan: LedgerPlan) -> DataFrame:
    """Group the codes in each company's rules into connected components, with pending revenue."""
    edges = (
        plan.tables["discount_rules"]
        .filter("charge_revenue_code_id IS NOT NULL")
        .select("invoicing_co_id", "discount_revenue_code_id", "charge_revenue_code_id")
        .toDF("graph", "node", "other")
    )
    components = connected_components(edges).toDF(*COMPANY_CODE_KEY, "family_id")
    pending_revenue = plan.code_revenue(plan.source_bills(), per=["invoicing_co_id"])
    family_window = "(PARTITION BY invoicing_co_id, family_id)"
    return components.join(pending_revenue, list(COMPANY_CODE_KEY), "left").selectExpr(
        *COMPANY_CODE_KEY,
        "family_id",
        f"count(*) OVER {family_window} AS family_size",
        "nvl(orig_revenue_mny, 0) AS code_mny",
        f"sum(nvl(orig_revenue_mny, 0)) OVER {family_window} AS family_mny",
    )


def attribute_discounts_within_bills(plan: LedgerPlan) -> DataFrame:
    """Allocate each discount on a pending bill across the bill's positive charges matching its rules.

    Shares are computed exactly and truncated toward zero. The remainder goes to the largest charge,
    so the shares sum to the discount. An unmatched discount keeps its amount with a null charge code.

    The result is materialised eagerly, in tasks of bounded size, and read from the shared folder.
    """
    company_bill_key = ("invoicing_co_id", *BILL_KEY)
    links = plan.lookups.discount_links
    # One entry per revenue code, regardless of line count. Amounts are negated to sort largest first.
    charges = F.expr(
        """
        collect_list(CASE WHEN code_mny > 0
                     THEN struct(-code_mny AS negated_mny, revenue_code_id AS code_id) END)"""
    )
    matching_charges_sql = (
        "sort_array(filter(charges, c -> array_contains(charge_codes, c.code_id)))"
    )
    discount_window = Window.partitionBy(*company_bill_key, "discount_code_id")
    discount = F.col("code_mny")
    charge = -F.col("charge.negated_mny")
    share = truncated_share(charge, F.sum(charge).over(discount_window), discount)
    remainder = F.when(
        F.zeroifnull("rank") == 0, discount - F.sum("share").over(discount_window)
    ).otherwise(0)
    with plan.sized_tasks("billdetails"):
        shares = (
            plan.code_revenue(plan.source_bills(), per=company_bill_key, codes=links)
            .withColumnRenamed("orig_revenue_mny", "code_mny")
            .withColumn("charges", charges.over(Window.partitionBy(*company_bill_key)))
            .join(links.filter("is_discount"), list(COMPANY_CODE_KEY))
            .selectExpr(
                *company_bill_key,
                "revenue_code_id AS discount_code_id",
                "code_mny",
                f"posexplode_outer({matching_charges_sql}) AS (rank, charge)",
            )
            .withColumns(
                {
                    "share": F.zeroifnull(share),
                    "charge_code_id": F.col("charge.code_id"),
                }
            )
            .withColumn("discount_mny", F.col("share") + remainder)
            .select(
                *company_bill_key, "discount_code_id", "charge_code_id", "discount_mny"
            )
        )
        return materialise_as_parquet(shares, "attributed-discounts")
