"""Aggregate billed revenue per extraction and revenue code.

The finest output grain is one row per company, class, day, code and account region. Downstream
row counts therefore do not grow with the number of accounts, bills or lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.wide import (
    WIDE_DECIMAL,
    checked_sum,
    try_cast_bigint,
    wide_sum,
)
from ledgerfold.keys import ACCOUNT, BOOK_KEY, COMPANY_CODE_KEY
from ledgerfold.runtime import get_shuffle_partitions

SLICE_KEY = (*BOOK_KEY, "revenue_code_id", "account_region")
SLICE_AMOUNT_COLUMNS = ("billed_mny", "regional_mny")
_BOOK_KEY_SQL = ", ".join(BOOK_KEY)

#: A tagged line's amount, counting duplicate invoice and bill rows; null on 64-bit overflow.
_BILLED_AMOUNT_SQL = "try_multiply(amount_mny, invoice_rows * bill_rows)"


def code_revenue(tagged_lines: DataFrame, per: Sequence[str] = BOOK_KEY) -> DataFrame:
    """Aggregate tagged lines into each code's amount, ``orig_revenue_mny``, and ``line_count``."""
    return _aggregate_by_code(tagged_lines, per, "sum(billed_mny)")


def try_aggregate_code_revenue(tagged_lines: DataFrame) -> DataFrame:
    """:func:`code_revenue` per extraction, where an amount beyond 64 bits is null, not an error."""
    return _aggregate_by_code(tagged_lines, BOOK_KEY, checked_sum(_BILLED_AMOUNT_SQL))


def _aggregate_by_code(
    tagged_lines: DataFrame, per: Sequence[str], total_sql: str
) -> DataFrame:
    return tagged_lines.groupBy(*per, "revenue_code_id").agg(
        F.expr(f"{total_sql} AS orig_revenue_mny"),
        F.expr("sum(billed_lines) AS line_count"),
    )


def compute_extraction_totals(extractions: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute control totals over the codes of every extraction, including those with no lines.

    A total is null on 64-bit overflow.
    """
    total_sql = checked_sum("nvl2(revenue_code_id, orig_revenue_mny, 0)")
    return (
        extractions.unionByName(codes, allowMissingColumns=True)
        .groupBy(*BOOK_KEY)
        .agg(
            F.expr("sum(invoice_count) AS invoice_count"),
            F.expr("coalesce(sum(line_count), 0) AS line_count"),
            F.expr("count(revenue_code_id) AS code_count"),
            F.expr(f"{total_sql} AS tot_revenue_mny"),
            F.expr("count(revenue_code_id) = 0 AS is_empty"),
        )
    )


def with_account_region(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_region`` and ``has_attributes``, which is null for an unknown account."""
    regions = accounts.selectExpr(
        *ACCOUNT, "region AS account_region", "true AS has_attributes"
    )
    return df.join(regions, list(ACCOUNT), "left")


def with_sales_region(df: DataFrame, sales_regions: DataFrame) -> DataFrame:
    """Add the ``sales_region_id`` to which the company maps ``account_region``, if any."""
    return df.join(sales_regions, ["invoicing_co_id", "account_region"], "left")


def aggregate_revenue_slices(
    tagged_lines: DataFrame,
    split_codes: DataFrame | None = None,
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate revenue by extraction, code and account region, the grain that the ledger needs.

    The lines must be tagged with bills enriched by :func:`with_account_region`.
    ``billed_mny`` sums to the code's amount. ``regional_mny`` is the amount that can be allocated
    by account region: it excludes accounts without attributes (null if only those were billed)
    and counts duplicate bill rows once. Both are additive over invoices. If either overflows
    64 bits, ``billed_mny`` is null.

    If ``split_codes`` (a single column of code IDs) is given, only those codes are split by region.
    """
    region = F.col("account_region")
    if split_codes is not None:
        region = F.when(F.col("revenue_code_id").isin(split_codes), region)
    regional_sql = "if(has_attributes, try_multiply(amount_mny, invoice_rows), NULL)"
    return (
        tagged_lines.withColumn("account_region", region)
        .groupBy(*SLICE_KEY, *extra_group_cols)
        .agg(
            *_build_slice_aggregates(_BILLED_AMOUNT_SQL, regional_sql),
            F.expr("sum(billed_lines) AS line_count"),
        )
    )


def merged_slices(slices: DataFrame) -> DataFrame:
    """Merge the slices of several invoice batches into one row per slice key."""
    return slices.groupBy(*SLICE_KEY).agg(
        *_build_slice_aggregates(*SLICE_AMOUNT_COLUMNS)
    )


def _build_slice_aggregates(billed_sql: str, regional_sql: str) -> list[Column]:
    regional_sum_sql = try_cast_bigint(wide_sum(regional_sql))
    regional_in_range_sql = (
        f"count({regional_sql}) = 0 OR {regional_sum_sql} IS NOT NULL"
    )
    return [
        F.expr(
            f"if({regional_in_range_sql}, {checked_sum(billed_sql)}, NULL) AS billed_mny"
        ),
        F.expr(f"{regional_sum_sql} AS regional_mny"),
    ]


def volume(amount_cols: Sequence[str], over_clause: str = "") -> str:
    """Build SQL that sums each row's largest absolute value among ``amount_cols``.

    If the result fits in 64 bits, so does every sum of these amounts, in any order. It is null on
    overflow, or if the first column is null in any row.
    """
    abs_amounts_sql = ", ".join(
        f"abs(CAST({amount_col} AS {WIDE_DECIMAL}))" for amount_col in amount_cols
    )
    total_sql = try_cast_bigint(f"sum(greatest(0, {abs_amounts_sql})) {over_clause}")
    return f"if(every({amount_cols[0]} IS NOT NULL) {over_clause}, {total_sql}, NULL)"


def nullify_out_of_range(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Set ``amount_cols`` to null for extractions that fail the :func:`volume` range check."""
    volume_df = df.withColumn(
        "volume", F.expr(volume(amount_cols, f"OVER (PARTITION BY {_BOOK_KEY_SQL})"))
    )
    checked_amounts = {
        amount_col: F.expr(f"nvl2(volume, {amount_col}, NULL)")
        for amount_col in amount_cols
    }
    return volume_df.withColumns(checked_amounts).drop("volume")


def headroom(slices: DataFrame) -> DataFrame:
    """Return each extraction's total, its :func:`volume`, and how many times that fits in 64 bits."""
    return (
        slices.groupBy(*BOOK_KEY)
        .agg(
            F.expr(f"{checked_sum('billed_mny')} AS tot_revenue_mny"),
            F.expr(f"{volume(SLICE_AMOUNT_COLUMNS)} AS volume_mny"),
        )
        .withColumn("in_range", F.isnotnull("volume_mny"))
        .withColumn("headroom", F.expr(f"{2**63 - 1} div nullif(volume_mny, 0)"))
    )


def repartition_by_extraction(df: DataFrame) -> DataFrame:
    """Repartition aggregated rows by extraction. This is the last shuffle before the ledger.

    The input is small but the downstream work is expensive, so the partition count is based on
    the available cores, and Spark must not coalesce the partitions by size.
    """
    parallelism = max(df.sparkSession.sparkContext.defaultParallelism, 8)
    return df.repartition(min(parallelism, get_shuffle_partitions(df)), *BOOK_KEY)


def aggregate_codes_with_regions(
    slices: DataFrame, sales_regions: DataFrame
) -> DataFrame:
    """Roll up :func:`aggregate_revenue_slices` to one row per code, with amount and regional split.

    ``account_regions`` lists only mapped account regions, so its size is bounded by the company's
    region mapping. ``has_unmapped`` indicates whether any regions are unmapped.
    """
    return (
        with_sales_region(slices, sales_regions)
        .groupBy(*BOOK_KEY, "revenue_code_id")
        .agg(
            F.expr("sum(billed_mny) AS orig_revenue_mny"),
            F.expr(
                "any(regional_mny IS NOT NULL AND sales_region_id IS NULL) AS has_unmapped"
            ),
            F.expr("""
                collect_list(struct(sales_region_id AS region_code, account_region,
                                    regional_mny AS posted_mny))
                FILTER (WHERE regional_mny IS NOT NULL AND sales_region_id IS NOT NULL)
                AS account_regions"""),
        )
    )


def with_code_policy(
    codes: DataFrame, revenue_codes: DataFrame, policies: DataFrame
) -> DataFrame:
    """Add each code's name, the company's policy for it, and ``has_policy``."""
    return (
        codes.join(revenue_codes, "revenue_code_id")
        .join(policies, list(COMPANY_CODE_KEY), "left")
        .withColumn("has_policy", F.expr("has_policy IS NOT NULL"))
    )
