"""Detect bills that are anomalous for their account before they are booked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import ACCOUNT, BILL_KEY
from ledgerfold.operators.lines import aggregate_bill_totals, filter_revenue_lines
from ledgerfold.operators.ordering import with_running_totals
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import checkpoint, materialise_as_parquet

#: Minimum bill counts to use an account's own median as its baseline, and to fully trust it.
MIN_BILLS_FOR_ACCOUNT_MEDIAN = 3
ESTABLISHED_ACCOUNT_MIN_BILLS = 5

_QUANTILE_ERROR = 0.001


def score_bills(billdetails: DataFrame, flag_one_in: int = 100) -> DataFrame:
    """Compute an anomaly score for every bill and flag the top ``1 / flag_one_in`` fraction.

    A bill's deviation is its absolute difference from the account's baseline amount, divided by
    that baseline. Overbilling an established account is the clearest and costliest error, so it
    is scored by the raw deviation. All other deviations are log-scaled. New accounts use the
    typical bill across all accounts as their baseline.
    """
    bills = checkpoint(
        aggregate_bill_totals(filter_revenue_lines(billdetails)).drop("line_count")
    )
    global_baseline = (
        bills.selectExpr("bigint(round(exp(avg(ln(1 + abs(amount_mny))))))").first()[0]
        or 1
    )
    # The two quantiles select the two middle bills; the sketch bounds memory for very large accounts.
    account_baselines = (
        bills.groupBy("account_num")
        .agg(
            F.expr("count(*) AS bills"),
            F.expr("percentile_approx(amount_mny, array(0.5, 0.5001)) AS middle"),
        )
        .selectExpr(
            "account_num",
            f"bills >= {ESTABLISHED_ACCOUNT_MIN_BILLS} AS is_established",
            f"if(bills >= {MIN_BILLS_FOR_ACCOUNT_MEDIAN}, (middle[0] + middle[1]) / 2, {global_baseline}) AS usual_mny",
        )
    )
    deviation = (
        f"abs(amount_mny - usual_mny) / if(usual_mny > 0, usual_mny, {global_baseline})"
    )
    is_overbilled = "is_established AND usual_mny > 0 AND amount_mny > usual_mny"
    score = f"if({is_overbilled}, {deviation}, log1p({deviation})) AS score"
    scored = salted_join(bills, account_baselines, ACCOUNT, BILL_KEY).selectExpr(
        *bills.columns, score
    )
    return _flag_highest(materialise_as_parquet(scored, "scores"), flag_one_in)


def _flag_highest(scored: DataFrame, flag_one_in: int) -> DataFrame:
    """Flag the top-scoring bills, ranking only those above a quantile safely below the cut-off."""
    count = scored.count()
    lower_quantile = 1 - 1 / flag_one_in - 2 * (_QUANTILE_ERROR + 1 / max(count, 1))
    min_score = scored.approxQuantile(
        "score", [max(lower_quantile, 0.0)], _QUANTILE_ERROR
    ) or [0.0]
    is_candidate = F.col("score") >= min_score[0]
    ranked = with_running_totals(
        scored.filter(is_candidate), [], [F.desc("score"), *BILL_KEY], "amount_mny"
    )
    candidates = ranked.selectExpr(
        *scored.columns, f"(place - 1) * {flag_one_in} < {count} AS flagged"
    )
    return candidates.union(
        scored.filter(~is_candidate).withColumn("flagged", F.lit(False))
    )
