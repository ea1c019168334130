"""Predict churn: the risk that an account receives its final bill in the coming months.

Usage declines before an account terminates. A logistic regression is trained on every earlier
monthly snapshot whose horizon has passed. The features describe each open account's recent usage
at that point, and the label is whether its final bill followed.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_midnight, utc_month
from ledgerfold.operators.lines import filter_revenue_lines
from ledgerfold.runtime import checkpoint
from ledgerfold.sources.tables import BillingTables

#: Bill types.
MONTHLY, FINAL, AFTER_FINAL = 1, 4, 7


def predict_termination_risk(
    tables: BillingTables,
    cut_off: date,
    horizon_months: int = 3,
    history_months: int = 12,
) -> DataFrame:
    """Predict ``risk`` for each account open at ``cut_off``, using only earlier bills and lines.

    An account's baseline usage is its mean over the ``history_months`` before each snapshot.
    ``terminated`` records whether the final bill occurred within the horizon, for evaluation.
    """
    snapshots = checkpoint(
        build_monthly_snapshots(tables, cut_off, horizon_months, history_months)
    )
    examples = snapshots.filter("snapshot < 0").select(
        array_to_vector("features").alias("features"),
        F.expr("double(terminated) AS label"),
    )
    open_accounts = snapshots.filter("snapshot = 0")
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return open_accounts.select(
            "account_num", "terminated", F.lit(base_rate).alias("risk")
        )
    model = LogisticRegression(regParam=0.001).fit(examples)
    return open_accounts.select(
        "account_num", "terminated", _risk_score(model).alias("risk")
    )


def _risk_score(model: LogisticRegressionModel) -> Column:
    """Compute reproducible scores by rounding coefficients, whose last digits vary with row order."""
    weights = F.lit(model.coefficients.toArray().round(3))
    terms = F.zip_with("features", weights, lambda feature, weight: feature * weight)
    log_odds = F.aggregate(terms, F.lit(round(model.intercept, 3)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-log_odds))


def build_monthly_snapshots(
    tables: BillingTables, cut_off: date, horizon_months: int, history_months: int
) -> DataFrame:
    """Build ``features`` and the outcome for each account at every month start when it was open.

    ``snapshot`` is the offset in months from the cut-off, and is 0 for the rows to score. Training
    rows come from all months whose entire horizon lies before the cut-off.
    """
    if cut_off.day != 1:
        raise ValueError("the cut-off must be the first day of a month")

    def month_offset(timestamp_col: str) -> Column:
        since_cut_off = F.months_between(
            utc_month(F.col(timestamp_col)), F.lit(cut_off)
        )
        return since_cut_off.cast("int").alias("month")

    accounts = (
        tables["billsummary"]
        .select("account_num", "bill_type_id", month_offset("bill_dtm"))
        .groupBy("account_num")
        .agg(
            F.expr(f"min(if(bill_type_id = {MONTHLY}, month, NULL)) AS opened"),
            F.expr(
                f"min(if(bill_type_id IN ({FINAL}, {AFTER_FINAL}), month, NULL)) AS closed"
            ),
            F.expr(f"min(if(bill_type_id = {FINAL}, month, NULL)) AS final_bill"),
        )
    )
    usage = (
        filter_revenue_lines(tables["billdetails"])
        .filter(
            (F.col("created_dtm") < utc_midnight(cut_off))
            & (F.col("sum_attr_1_value") > 0)
        )
        .groupBy("account_num", month_offset("created_dtm"))
        .agg(F.expr("count(*) AS charges"))
        .groupBy("account_num")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, charges))) AS charges")
        )
    )
    history = (
        f"transform(sequence(1, {history_months}), back -> charges[snapshot - back])"
    )
    snapshot_months = f"array_append(sequence(least(opened, -{horizon_months}), -{horizon_months}), 0)"
    return (
        accounts.join(usage, "account_num", "left")
        .withColumn("snapshot", F.explode(F.expr(snapshot_months)))
        .filter("opened < snapshot AND (closed < snapshot) IS NOT TRUE")
        .selectExpr("*", f"array_compact({history}) AS past")
        .selectExpr(
            "*", "try_divide(aggregate(past, 0L, (a, b) -> a + b), size(past)) AS usual"
        )
        .select(
            "account_num",
            "snapshot",
            F.expr(f"(final_bill < snapshot + {horizon_months}) IS TRUE AS terminated"),
            _build_features().alias("features"),
        )
    )


def _build_features() -> Column:
    """Build features from the last three months' charge counts, absolute and relative to baseline.

    Each is bounded to [-1, 1] so that the largest accounts do not dominate the fit.
    """
    recent = [f"nvl(charges[snapshot - {lag}], usual)" for lag in (1, 2, 3)]
    features = [
        *(f"tanh({charges} / usual - 1)" for charges in recent),
        *(f"1 / sqrt({charges})" for charges in [*recent, "usual"]),
        "double(charges[snapshot - 1] IS NULL)",
    ]
    return F.array(*(F.expr(f"nvl({feature}, 0D)") for feature in features))
