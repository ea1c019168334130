"""Bill line transformations: the only part of a run that scales with the largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.codes import revenue_code
from ledgerfold.keys import BILL_KEY, BOOK_KEY

#: Only lines from this feed count as billed revenue.
IS_REVENUE = "revenue_feed_id = -1"


def parse_lines(billdetails: DataFrame) -> DataFrame:
    """Add each line's ``revenue_code_id`` (null if unparseable) and ``amount_mny`` (never null)."""
    return billdetails.withColumns(
        {
            "revenue_code_id": revenue_code(F.col("group_attr_1")),
            "amount_mny": F.expr("coalesce(sum_attr_1_value, 0)"),
        }
    )


def filter_revenue_lines(billdetails: DataFrame) -> DataFrame:
    """Return the parsed lines of the revenue feed, regardless of code."""
    return parse_lines(billdetails.filter(IS_REVENUE))


def filter_extractable_lines(
    billdetails: DataFrame, revenue_codes: DataFrame
) -> DataFrame:
    """Return the revenue lines whose code is in ``revenue_codes``."""
    return filter_revenue_lines(billdetails).join(
        revenue_codes, "revenue_code_id", "left_semi"
    )


def with_code_fault(lines: DataFrame, revenue_codes: DataFrame) -> DataFrame:
    """Add ``code_fault`` to parsed lines: 'BAD_CODE', 'UNKNOWN_CODE', or null for a valid code."""
    known_codes = revenue_codes.selectExpr("revenue_code_id", "true AS is_known")
    fault = F.expr("""
        CASE WHEN revenue_code_id IS NULL THEN 'BAD_CODE'
             WHEN is_known IS NULL THEN 'UNKNOWN_CODE' END""")
    joined = lines.join(known_codes, "revenue_code_id", "left")
    return joined.withColumn("code_fault", fault).drop("is_known")


def aggregate_bill_totals(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``amount_mny`` and ``line_count`` by bill and ``extra_keys``.

    Partial aggregation before the shuffle keeps a very large bill from becoming a hot key.
    """
    return lines.groupBy(*BILL_KEY, *extra_keys).agg(
        F.expr("sum(amount_mny) AS amount_mny"), F.expr("count(*) AS line_count")
    )


def aggregate_billed_totals(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_bill_totals` within each extraction of the invoiced ``bills``.

    ``billed_mny`` and ``billed_lines`` count a line again for every duplicate of its invoice or
    bill row, as the ledger does; ``amount_mny`` and ``line_count`` count it once.
    """
    return join_totals_to_bills(aggregate_bill_totals(lines), bills)


def join_totals_to_bills(totals: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_billed_totals` from pre-aggregated lines."""
    return _with_billed_amounts(
        totals.join(_filter_dated_bills(bills), list(BILL_KEY)), "line_count"
    )


def join_lines_to_bills(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Like :func:`aggregate_billed_totals`, but per line, for steps that need the revenue code.

    A typical bill has barely more lines than codes, so pre-aggregating by bill and code would
    cost a second shuffle of nearly all lines. They are shuffled once, and adaptive query
    execution splits the skewed partition of a very large bill.
    """
    return _with_billed_amounts(
        lines.join(_filter_dated_bills(bills), list(BILL_KEY)), "1"
    )


def replicate_billed_lines(joined_lines: DataFrame) -> DataFrame:
    """Replicate each line from :func:`join_lines_to_bills` as many times as it is billed."""
    return joined_lines.selectExpr("*", "explode(sequence(1, billed_lines))").select(
        *BOOK_KEY, *BILL_KEY, "revenue_code_id", "amount_mny"
    )


def _filter_dated_bills(bills: DataFrame) -> DataFrame:
    """Drop bills with no VAT date. Their extractions are registered but have no lines."""
    return bills.filter("vat_date IS NOT NULL")


def _with_billed_amounts(df: DataFrame, line_count_expr: str) -> DataFrame:
    return df.selectExpr(
        "*",
        "amount_mny * invoice_rows * bill_rows AS billed_mny",
        f"{line_count_expr} * invoice_rows * bill_rows AS billed_lines",
    )
