"""Forecast monthly revenue per revenue code, as a baseline for the month being closed.

The model applies exponential smoothing after clipping outliers, so that one very large
bill cannot dominate next month's forecast. A single decay factor is selected for all
codes by backtesting on the last few known months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_month
from ledgerfold.runtime import checkpoint

#: Candidate decay factors: a month's weight relative to the following month.
DECAYS = (0.0, 0.25, 0.5, 0.625, 0.75)
BACKTEST_MONTHS = 3
#: Values are clipped at this many median absolute deviations from the median of recent months.
CLIP_DEVIATIONS = 3
RECENT_MONTHS = 6


def forecast_revenue(lines: DataFrame) -> DataFrame:
    """Hold out the latest month and forecast it for every code that was billed before it."""
    monthly = checkpoint(
        lines.groupBy(
            "revenue_code_id", utc_month(F.col("created_dtm")).alias("month")
        ).agg(F.expr("sum(amount_mny) AS money"))
    )
    target_month = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    series = _build_monthly_series(
        monthly.withColumn("age", F.months_between(target_month, "month").cast("int"))
    )
    forecasts = _compute_forecasts(series)
    best = (
        forecasts.filter("origin > 0")
        .groupBy("decay")
        .agg(F.expr("sum(abs(forecast_mny - actual_mny)) AS error"))
        .orderBy("error", "decay")
        .first()
    )
    return (
        forecasts.filter(
            (F.col("origin") == 0) & (F.col("decay") == (best.decay if best else 0))
        )
        .withColumn("target_month", target_month)
        .select(
            "revenue_code_id", "target_month", "actual_mny", "naive_mny", "forecast_mny"
        )
    )


def _build_monthly_series(monthly: DataFrame) -> DataFrame:
    """Build each code's zero-filled series, from ``age`` 0 (held out) back to its first month."""
    return (
        monthly.groupBy("revenue_code_id")
        .agg(F.expr("map_from_entries(collect_list(struct(age, money))) AS by_age"))
        .selectExpr("*", "explode(sequence(0, array_max(map_keys(by_age)))) AS age")
        .selectExpr("revenue_code_id", "age", "nvl(by_age[age], 0) AS money")
    )


def _compute_forecasts(series: DataFrame) -> DataFrame:
    """Forecast the month with age ``origin`` from earlier months, for each code and decay."""

    def recent_median(expr: str) -> str:
        return f"""median(if(lag BETWEEN 1 AND {RECENT_MONTHS}, {expr}, NULL))
                   OVER (PARTITION BY revenue_code_id, origin)"""

    return (
        series.selectExpr(
            "*", f"explode(sequence(0, least(age, {BACKTEST_MONTHS}))) AS origin"
        )
        .selectExpr("*", "age - origin AS lag")
        .selectExpr("*", f"{recent_median('money')} AS usual")
        .selectExpr(
            "*", f"{CLIP_DEVIATIONS} * {recent_median('abs(money - usual)')} AS leeway"
        )
        .withColumn("decay", F.explode(F.lit(list(DECAYS))))
        .selectExpr(
            "*",
            "least(greatest(money, usual - leeway), usual + leeway) AS clipped",
            "if(lag > 0, pow(decay, lag - 1), NULL) AS weight",
        )
        .groupBy("revenue_code_id", "origin", "decay")
        .agg(
            F.expr("sum(if(lag = 0, money, 0)) AS actual_mny"),
            F.expr("sum(if(lag = 1, money, 0)) AS naive_mny"),
            F.expr("round(sum(weight * clipped) / sum(weight)) AS forecast_mny"),
        )
        .filter("forecast_mny IS NOT NULL")
    )
