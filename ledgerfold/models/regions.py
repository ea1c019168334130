"""Suggest a sales region for accounts that lack one, based on their billed regional codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.codes import region_in_name
from ledgerfold.models.naive_bayes import predict_held_out
from ledgerfold.operators.lines import parse_lines
from ledgerfold.operators.validation import HAS_REGIONAL_NAME
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint

#: Total token weight of an account's regional lines, regardless of count. Its company has weight 1.
_LINE_EVIDENCE = 10


def predict_regions(plan: LedgerPlan) -> DataFrame:
    """Return the known and predicted sales region of every billed and invoiced account.

    Predictions are leave-one-out, so the known regions can be used to measure accuracy.
    """
    examples = checkpoint(_build_examples(plan))
    return predict_held_out(examples).selectExpr(
        "account_num",
        "invoicing_co_id",
        "label AS known_region",
        "prediction AS predicted_region",
        "confidence",
    )


def _build_examples(plan: LedgerPlan) -> DataFrame:
    tables, lookups = plan.tables, plan.lookups
    code_region = F.when(
        F.expr(HAS_REGIONAL_NAME), region_in_name(F.col("revenue_code_name"))
    )
    region_counts = (
        parse_lines(tables["billdetails"])
        .join(
            lookups.revenue_codes.withColumn("named", code_region),
            "revenue_code_id",
            "left",
        )
        .groupBy("account_num", "named")
        .agg(F.expr("count(named) AS lines"))
        .groupBy("account_num")
        .agg(
            F.expr(
                "collect_list(struct(named, lines)) FILTER (WHERE lines > 0) AS named"
            ),
            F.expr("sum(lines) AS lines"),
        )
    )
    companies = (
        tables["inv_summary"]
        .join(lookups.companies, "invoicing_co_name")
        .groupBy("account_num")
        .agg(F.expr("min(invoicing_co_id) AS invoicing_co_id"))
    )
    return plan.with_regions(region_counts.join(companies, "account_num")).selectExpr(
        "account_num",
        "invoicing_co_id",
        "sales_region_id AS label",
        f"""map_concat(
                map('company ' || invoicing_co_id, 1L),
                map_filter(
                    map_from_entries(transform(named, n -> struct(
                        'names ' || n.named, bigint(round({_LINE_EVIDENCE} * n.lines / lines))))),
                    (token, weight) -> weight > 0))
            AS tokens""",
    )
