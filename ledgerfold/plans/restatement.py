"""Compute correcting entries: the per-cell ledger deltas caused by a rule change."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import CELL_KEY, EXTRACTION_KEY
from ledgerfold.operators.reconciliation import ledger
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint
from ledgerfold.settings import BillClasses


def compute_bill_class_delta(plan: LedgerPlan, old_classes: BillClasses) -> DataFrame:
    """Return the ledger delta of switching from ``old_classes`` to the plan's bill classes.

    Both versions are scopes of the same plan, so invoices, bills and lines are read and joined
    only once. The scope is encoded as a class name prefix until bills are joined to invoices.
    """
    classes_by_scope = {"old": old_classes, "new": plan.settings.bill_classes}
    prefixed_classes = {
        scope + name: types
        for scope, classes in classes_by_scope.items()
        for name, types in classes.items()
    }
    prefixed_name = F.col("bill_type_name")
    bills = plan.bills(
        plan.source_documents(), F.lit("both"), prefixed_classes
    ).withColumns(
        {
            "scope": F.left(prefixed_name, F.lit(3)),
            "bill_type_name": F.substr(prefixed_name, F.lit(4)),
        }
    )
    return diff_cells(ledger(plan.fitted_books(plan.slices(bills))))


def compute_exact_shares_delta(plan: LedgerPlan) -> DataFrame:
    """Return the ledger delta of switching the plan to exact arithmetic on the same revenue."""
    exact_plan = LedgerPlan(plan.tables, replace(plan.settings, exact_shares=True))
    slices = checkpoint(plan.slices(plan.source_bills()))
    old_ledger = ledger(plan.fitted_books(slices)).withColumn("scope", F.lit("old"))
    new_ledger = ledger(exact_plan.fitted_books(slices)).withColumn(
        "scope", F.lit("new")
    )
    return diff_cells(old_ledger.unionByName(new_ledger))


def diff_cells(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the cells whose net revenue differs between the 'old' and 'new' scopes."""
    return (
        cells.groupBy(*group_cols, *EXTRACTION_KEY, *CELL_KEY)
        .agg(
            F.expr("sum(if(scope = 'old', post_general_mny, NULL)) AS old_mny"),
            F.expr("sum(if(scope = 'new', post_general_mny, NULL)) AS new_mny"),
        )
        .filter("old_mny IS DISTINCT FROM new_mny")
        .selectExpr(
            *group_cols,
            *EXTRACTION_KEY,
            *CELL_KEY,
            """CASE WHEN old_mny IS NULL THEN 'ADDED'
                    WHEN new_mny IS NULL THEN 'REMOVED'
                    ELSE 'CHANGED' END AS change_kind""",
            "old_mny",
            "new_mny",
            "nvl(new_mny, 0) - nvl(old_mny, 0) AS delta_mny",
        )
    )
