"""Suggest an allocation policy for billed revenue codes that lack one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.models.naive_bayes import predict_held_out
from ledgerfold.operators.revenue import with_account_region
from ledgerfold.operators.routing import ROUTE
from ledgerfold.operators.validation import HAS_REGIONAL_NAME
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint


def suggest_policies(plan: LedgerPlan) -> DataFrame:
    """Return one suggestion per billed code and company that has policies, but none for that code.

    ``agrees_with_peers`` compares it with the other companies' most common policy, if any.
    ``held_out_accuracy`` is the fraction of labelled codes whose policy is predicted correctly.
    """
    predictions = predict_policies(plan)
    accuracy = predictions.filter("label IS NOT NULL").selectExpr(
        "avg(int(prediction <=> label))"
    )
    companies = (
        plan.tables["rev_criteria"]
        .join(plan.lookups.companies, "invoicing_co_id", "left_semi")
        .selectExpr("collect_set(invoicing_co_id)")
    )
    return (
        predictions.withColumn("companies", companies.scalar())
        .withColumn("held_out_accuracy", accuracy.scalar())
        .selectExpr(
            "explode(array_except(companies, classified_by)) AS invoicing_co_id", "*"
        )
        .selectExpr(
            "invoicing_co_id",
            "revenue_code_id",
            "revenue_code_name",
            "line_count",
            "billed_mny",
            "prediction.*",
            "confidence",
            "prediction = label AS agrees_with_peers",
            "held_out_accuracy",
        )
    )


def predict_policies(plan: LedgerPlan) -> DataFrame:
    """Return every billed code with its most common valid policy (``label``) and a ``prediction``.

    Features come from the code's name and billing profile: the sign and magnitude of its lines,
    and whether one account region dominates them.
    """
    policies_by_code = plan.lookups.policies.groupBy("revenue_code_id").agg(
        F.expr("collect_set(invoicing_co_id) AS classified_by"),
        F.expr(f"""
            collect_list(struct(if(derive_ratio_use = 'Y', 'Y', 'N') AS derive_ratio_use,
                                region_criteria, revenue_type))
            FILTER (WHERE {ROUTE} != 'UNKNOWN') AS policies"""),
    )
    features = f"""
        array_union(
            array('regional name ' || ({HAS_REGIONAL_NAME}),
                  'negative ' || (2 * negative_lines > line_count),
                  'digits ' || round(digits / line_count),
                  'one region ' || (4 * top_region_lines > line_count)),
            regexp_extract_all(lower(revenue_code_name), r'\\p{{L}}+', 0))"""
    examples = (
        _build_billing_profiles(plan)
        .join(plan.lookups.revenue_codes, "revenue_code_id")
        .join(policies_by_code, "revenue_code_id", "left")
        .selectExpr(
            "revenue_code_id",
            "revenue_code_name",
            "line_count",
            "billed_mny",
            "nvl(classified_by, array()) AS classified_by",
            """array_max(transform(policies, p -> struct(
                   size(filter(policies, other -> other = p)) AS votes, p AS policy))).policy
               AS label""",
            f"map_from_entries(transform({features}, trait -> struct(trait, 1L))) AS tokens",
        )
    )
    return predict_held_out(checkpoint(examples), smoothing=0.05)


def _build_billing_profiles(plan: LedgerPlan) -> DataFrame:
    measures = {
        "line_count": "count(*)",
        "billed_mny": "sum(amount_mny)",
        "negative_lines": "count_if(amount_mny < 0)",
        "digits": "sum(floor(log10(1 + abs(amount_mny))))",
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    by_account = (
        plan.lines()
        .groupBy("account_num", "revenue_code_id")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    return (
        with_account_region(by_account, plan.tables["accountattributes"])
        .groupBy("revenue_code_id", "account_region")
        .agg(*sum_exprs)
        .groupBy("revenue_code_id")
        .agg(F.expr("max(line_count) AS top_region_lines"), *sum_exprs)
    )
