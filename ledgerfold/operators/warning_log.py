"""Build the warning log for a run. Warnings do not affect amounts or statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import BOOK_KEY, CELL_KEY

_WARNINGS_DDL = """array<struct<warning string, discount_code_id bigint, revenue_code_id bigint,
                            region_code string, amount_mny bigint>>"""

#: One SQL expression per warning type, each returning an array of a book's warnings.
_WARNING_EXPRS = (
    """if(outcome IN ('PLUGGED', 'LOST'),
          array(struct(outcome, NULL, plug_code_id, plug_region, diff_mny)), NULL)""",
    """transform(skipped, s -> struct(
           'SKIPPED', s.discount_code_id, s.revenue_code_id, s.region_code, s.balance_mny))""",
    """transform(filter(offsets, o -> o.balance_mny IS NULL), o -> struct(
           'UNCOVERED', o.discount_code_id, o.charge_code_id, o.region_code, o.discount_mny))""",
    """transform(filter(concat(offsets, shares), d -> d.balance_mny < 0), d -> struct(
           'OVER_DISCOUNT', d.discount_code_id, d.charge_code_id, d.region_code, d.balance_mny))""",
    """if(billed_mny IS NULL AND failures IS NULL,
          array(struct('EMPTY', NULL, NULL, NULL, 0L)), NULL)""",
)


def warning_log(books: DataFrame, key: tuple[str, ...] = BOOK_KEY) -> DataFrame:
    """Return one row per reconciled book, warning, discount and cell, with its ``amount_mny``.

    - PLUGGED and LOST: the reconciliation difference, reported on the default cell.
    - SKIPPED: the balance of a negative cell skipped by a specific discount.
    - UNCOVERED: an account-region discount in a region where its charge has no cell.
    - OVER_DISCOUNT: the negative balance remaining after a discount.
    - EMPTY: a successful extraction with no lines, whose book is all null.
    """
    warning_arrays = (
        f"nvl(CAST({expr} AS {_WARNINGS_DDL}), array())" for expr in _WARNING_EXPRS
    )
    # Account regions within a cell each hold part of the discount, but share the same balance.
    amount_sql = (
        "nvl(sum(amount_mny) FILTER (WHERE warning = 'UNCOVERED'), min(amount_mny))"
    )
    return (
        books.selectExpr(*key, f"inline(concat({', '.join(warning_arrays)}))")
        .groupBy(*key, "warning", "discount_code_id", *CELL_KEY)
        .agg(F.expr(amount_sql).alias("amount_mny"))
    )
