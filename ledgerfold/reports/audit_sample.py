"""Monetary-unit sampling: deterministic bill selection weighted by amount."""

from pyspark.sql import DataFrame

from ledgerfold.keys import BILL_KEY
from ledgerfold.operators.lines import aggregate_bill_totals, filter_revenue_lines
from ledgerfold.operators.ordering import with_running_totals


def draw_monetary_unit_sample(
    billdetails: DataFrame, num_points: int = 1000
) -> DataFrame:
    """Sample bills with positive amounts at evenly spaced points along their running total.

    Point ``k`` is at ``floor((2k - 1) * total / (2 * num_points))``. The number of points below
    a position has a closed form, so each bill's ``hits`` is computed without a join.
    """
    bills = (
        aggregate_bill_totals(filter_revenue_lines(billdetails))
        .filter("amount_mny > 0")
        .drop("line_count")
    )

    def count_points_below(position: str) -> str:
        total = "CAST(group_total AS decimal(19,0))"
        return f"({2 * num_points} * CAST({position} AS decimal(19,0)) + {total} - 1) div (2 * {total})"

    return (
        with_running_totals(bills, group=[], order=BILL_KEY, amount="amount_mny")
        .selectExpr("*", "running_total - amount_mny AS start_mny")
        .selectExpr(
            *BILL_KEY,
            "amount_mny",
            "start_mny",
            f"{count_points_below('running_total')} - {count_points_below('start_mny')} AS hits",
        )
        .filter("hits > 0")
    )
