"""Compute everything a run needs from the bill lines in a single scan.

Lines with a valid code are aggregated into revenue slices. The same aggregation keeps bill-level
detail for two kinds of lines: those rejected for an invalid code, and those of bills whose claimed
invoice has changed. Control totals are collected as observed metrics while the sums are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerfold.functions.wide import checked_sum
from ledgerfold.keys import BILL_KEY, EXTRACTION_KEY
from ledgerfold.operators import revenue
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import materialise_as_parquet

#: Bills included only for change tracking have a null scope and belong to no extraction.
_IS_WATCHED = "scope IS NULL"
_IS_REJECTED = "code_fault IS NOT NULL"

_DETAIL_EXPRS = {
    "revenue_code_id": f"if({_IS_WATCHED} OR {_IS_REJECTED}, NULL, revenue_code_id)",
    **{name: f"if({_IS_WATCHED} OR {_IS_REJECTED}, {name}, NULL)" for name in BILL_KEY},
    "group_attr_1": f"if({_IS_REJECTED}, group_attr_1, NULL)",
}
_CONTROL_TOTAL_FILTERS = {"accepted": f"NOT {_IS_REJECTED}", "rejected": _IS_REJECTED}


class LineScan:
    """Eagerly scans the lines of the materialised, invoiced ``bills`` and any ``watched_bills``.

    ``totals`` holds the counts and amounts of the accepted and rejected lines of ``bills``.
    """

    def __init__(
        self, plan: LedgerPlan, bills: DataFrame, watched_bills: DataFrame | None = None
    ) -> None:
        if watched_bills is not None:
            row_count_cols = {"invoice_rows": F.lit(1), "bill_rows": F.lit(1)}
            watched_keys = watched_bills.select(
                *BILL_KEY, F.lit(plan.settings.run_date).alias("vat_date")
            )
            watched_keys = materialise_as_parquet(
                watched_keys.distinct(), "watched-bills"
            )
            bills = bills.unionByName(
                watched_keys.withColumns(row_count_cols), allowMissingColumns=True
            )
        lines = plan.judged_lines(bills).withColumns(
            {name: F.expr(expr) for name, expr in _DETAIL_EXPRS.items()}
        )
        detail_cols = ("code_fault", *BILL_KEY, "group_attr_1")
        sums = revenue.aggregate_revenue_slices(
            lines, plan.lookups.account_region_codes, detail_cols
        )

        metric_exprs = []
        for name, predicate in _CONTROL_TOTAL_FILTERS.items():
            condition = f"{predicate} AND NOT {_IS_WATCHED}"
            metric_exprs.append(
                f"nvl(sum(if({condition}, line_count, 0)), 0) AS {name}_lines"
            )
            metric_exprs.append(
                f"nvl2(sum(1), {_build_billed_sum_sql(condition)}, 0) AS {name}_mny"
            )
        observation = Observation()
        self._sums = materialise_as_parquet(
            sums.observe(observation, *map(F.expr, metric_exprs)), "line-sums"
        )
        self.totals: dict[str, int | None] = observation.get

    def control_row(self) -> DataFrame:
        """Return ``totals`` as a single-row DataFrame."""
        metric_cols = (
            F.lit(value).cast("bigint").alias(name)
            for name, value in self.totals.items()
        )
        return self._sums.sparkSession.range(1, numPartitions=1).select(*metric_cols)

    def slices(self) -> DataFrame:
        accepted_sums = self._sums.filter(f"NOT ({_IS_WATCHED} OR {_IS_REJECTED})")
        return accepted_sums.select(*revenue.SLICE_KEY, *revenue.SLICE_AMOUNT_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return rejection ``reason``, line count and amount per extraction, bill and raw code."""
        return self._sums.filter(f"{_IS_REJECTED} AND NOT {_IS_WATCHED}").selectExpr(
            *EXTRACTION_KEY,
            *BILL_KEY,
            "group_attr_1",
            "if(nvl(trim(group_attr_1), '') = '', 'NO_CODE', code_fault) AS reason",
            "line_count",
            "billed_mny AS rejected_mny",
        )

    def watched_money(self) -> DataFrame:
        """Return ``bill_mny`` and ``usable_mny`` (known codes only) per watched bill with lines."""
        return (
            self._sums.filter(_IS_WATCHED)
            .groupBy(*BILL_KEY)
            .agg(
                F.expr(_build_billed_sum_sql("true")).alias("bill_mny"),
                F.expr(_build_billed_sum_sql(f"NOT {_IS_REJECTED}")).alias(
                    "usable_mny"
                ),
            )
        )


def _build_billed_sum_sql(condition: str) -> str:
    return checked_sum(f"if({condition}, billed_mny, 0)")
