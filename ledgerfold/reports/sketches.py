"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start, utc_month
from ledgerfold.operators.lines import aggregate_billed_totals
from ledgerfold.plans.ledger import LedgerPlan


def estimate_distinct_accounts(lines: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count lines and estimate distinct accounts per code and month, per code, per month and overall.

    HyperLogLog sketches are built once and merged for the coarser levels. The standard error is
    ``1.04 / sqrt(2**precision_bits)``, about 1.1% by default.
    """
    return (
        lines.groupBy(
            "revenue_code_id", utc_month(F.col("created_dtm")).alias("line_month")
        )
        .agg(
            F.expr("count(*) AS lines"),
            F.hll_sketch_agg(F.xxhash64("account_num"), precision_bits).alias(
                "accounts"
            ),
        )
        .cube("revenue_code_id", "line_month")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(accounts)) AS account_estimate"),
        )
    )


def estimate_bill_amount_quantiles(
    plan: LedgerPlan,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate bill amount quantiles per company, class and month, within ``1 / accuracy`` rank error."""
    group_columns = ("invoicing_co_id", "bill_type_name", "vat_month")
    quantiles = F.percentile_approx(
        "bill_mny", [percentile / 100 for percentile in percentiles], accuracy
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    )
    return (
        aggregate_billed_totals(plan.lines(), plan.all_bills())
        .withColumn("vat_month", month_start(F.col("vat_date")))
        .groupBy(*group_columns, "account_num", "bill_seq")
        .agg(F.expr("sum(billed_mny) AS bill_mny"))
        .groupBy(*group_columns)
        .agg(F.expr("count(*) AS bill_count"), quantiles.alias("quantiles"))
        .select(
            *group_columns,
            "bill_count",
            exploded_quantiles.alias("percent", "amount_mny"),
        )
        .select(*group_columns, "percent", "bill_count", "amount_mny")
    )


def find_heavy_hitter_accounts(
    billdetails: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find accounts with at least ``min_share`` of a month's lines using a frequent-items sketch.

    There are no false negatives, and no account below 80% of the threshold is reported.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the lines, under 10% of min_share.
    max_items_tracked = int(40 / min_share)
    num_candidates = int(2 / min_share)
    return (
        billdetails.groupBy(utc_month(F.col("created_dtm")).alias("line_month"))
        .agg(
            F.expr("count(*) AS month_lines"),
            F.expr(
                f"approx_top_k(account_num, {num_candidates}, {max_items_tracked}) AS frequent"
            ),
        )
        .selectExpr(
            "line_month",
            "month_lines",
            "inline(frequent) AS (account_num, line_estimate)",
        )
        .filter(F.col("line_estimate") >= F.col("month_lines") * (0.9 * min_share))
        .select("line_month", "account_num", "month_lines", "line_estimate")
    )
