"""Paged books of unbounded size: one row per cell, with discounts applied by dependency level.

Two discounts depend on each other only if they target the same cell. Each cell holds an ordered
queue of its discounts, and a discount is ready once it is first in the queue of all its cells.
The ready discounts form a level; they share no cells, so one aggregation and one join apply them
across all extractions. The number of iterations equals the stacking depth. The resulting cells
match the fold in :mod:`ledgerfold.operators.proration`, which requires a book to fit in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import ShareFunction, share_overflows
from ledgerfold.functions.wide import WIDE_DECIMAL, checked_sum, wide_sum
from ledgerfold.keys import BOOK_KEY, CELL_KEY, CELL_AMOUNT_COLUMNS
from ledgerfold.operators import reconciliation
from ledgerfold.operators.allocation import IS_REVENUE_POSTING
from ledgerfold.operators.books import build_books
from ledgerfold.operators.failures import FailureReason
from ledgerfold.operators.proration import ADJUSTMENT_REGION
from ledgerfold.runtime import materialise_as_parquet

_CODE_KEY = [*BOOK_KEY, "revenue_code_id"]
_DISCOUNT_STEP_KEY = [*BOOK_KEY, "terms"]

#: Fields are ordered so that sorting by this struct puts discounts in application order.
_DISCOUNT_TERMS_SQL = """
    struct(revenue_type = 'DG' AS is_general, revenue_code_id, revenue_type,
           orig_revenue_mny AS amount_mny,
           revenue_code_id <=> adjustment.discount_code_id AS is_adjustment) AS terms"""
_IS_ELIGIBLE_CELL = "(terms.is_general OR post_general_mny >= 0)"
_CELL_STRUCT_SQL = f"struct({', '.join((*CELL_KEY, *CELL_AMOUNT_COLUMNS))})"
_ARRAY_COLUMNS = (
    "codes",
    "weights",
    "cells",
    "offsets",
    "shares",
    "skipped",
    "failures",
)


def paged_books(balanced_postings: DataFrame, share_fn: ShareFunction) -> DataFrame:
    """Build reconciled books from balanced postings, splitting each across rows (pages).

    A book's first page holds its totals, weights, failures and default cell. All other entries go
    on continuation pages, flagged ``overleaf``, with at most one code per page. The array columns
    match those of a single-row book, so the ledger, audit trail, failure log and warnings are
    derived the same way.
    """
    postings = materialise_as_parquet(balanced_postings, "postings")
    discounts = postings.filter("route = 'PRORATE'").selectExpr(
        *BOOK_KEY, _DISCOUNT_TERMS_SQL, "charge_codes", "adjustment"
    )
    queued_cells = materialise_as_parquet(
        _build_cell_queues(postings, discounts), "queued-cells"
    )
    levels = [_apply_discount_level(queued_cells, share_fn)]
    while not levels[-1].filter("size(queue) > 0").isEmpty():
        levels.append(_apply_discount_level(levels[-1], share_fn))
    steps = reduce(DataFrame.union, levels)
    cells = queued_cells.unionByName(steps.select(*queued_cells.columns)).filter(
        "size(queue) = 0"
    )

    matched_discounts = queued_cells.selectExpr(
        *BOOK_KEY, "explode(queue) AS terms"
    ).distinct()
    failed_discounts = (
        discounts.join(matched_discounts, _DISCOUNT_STEP_KEY, "left_anti")
        .selectExpr(
            *_DISCOUNT_STEP_KEY,
            f"nvl(adjustment.fault, '{FailureReason.NO_TARGETS}') AS reason",
        )
        .union(
            steps.filter("reason IS NOT NULL")
            .select(*_DISCOUNT_STEP_KEY, "reason")
            .distinct()
        )
    )
    headers = build_books(postings).drop("codes", "cells", "offsets", "discounts")
    headers = materialise_as_parquet(headers, "book-heads")
    cells = cells.join(
        headers.select(*BOOK_KEY, "plug_code_id", "plug_region"), list(BOOK_KEY)
    ).selectExpr(
        "*",
        "(revenue_code_id = plug_code_id AND region_code = plug_region) IS TRUE AS is_default",
    )
    continuation_dfs = [
        build_books(postings, _CODE_KEY).select(*BOOK_KEY, "codes", "offsets"),
        cells.filter("NOT is_default").selectExpr(
            *BOOK_KEY, f"array({_CELL_STRUCT_SQL}) AS cells"
        ),
        steps.filter("shares IS NOT NULL OR skipped IS NOT NULL").select(
            *BOOK_KEY, "shares", "skipped"
        ),
    ]
    pages = _reconcile_headers(headers, cells, failed_discounts)
    for continuation_df in continuation_dfs:
        pages = pages.unionByName(
            continuation_df.selectExpr("*", "true AS overleaf"), True
        )
    return pages.withColumns(
        {name: F.coalesce(name, F.array()) for name in _ARRAY_COLUMNS}
    )


def convert_to_pages(books: DataFrame) -> DataFrame:
    """Convert reconciled single-row books to first pages with no continuation pages."""
    return books.withColumn("overleaf", F.expr("boolean(NULL)"))


def filter_first_pages(pages: DataFrame) -> DataFrame:
    """Return each book's first page, which holds its totals and failures."""
    return pages.filter("overleaf IS NULL")


def filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Return all pages of the books that have no failures."""
    return pages.join(
        reconciliation.filter_successful_books(filter_first_pages(pages)),
        list(BOOK_KEY),
        "left_semi",
    )


def summarise_results(pages: DataFrame) -> DataFrame:
    """Return each book's status and totals, counting cells across all its pages."""
    totals = reconciliation.results(filter_first_pages(pages))
    cell_counts = pages.groupBy(*BOOK_KEY).agg(F.expr("sum(size(cells)) AS cell_count"))
    return (
        totals.drop("cell_count")
        .join(cell_counts, list(BOOK_KEY))
        .select(*totals.columns)
    )


def _build_cell_queues(postings: DataFrame, discounts: DataFrame) -> DataFrame:
    """Build each cell's discount ``queue``, including any cell the adjustment discount creates."""
    valid_discounts = discounts.filter("adjustment.fault IS NULL")
    queues = (
        valid_discounts.selectExpr(
            *_DISCOUNT_STEP_KEY, "explode(charge_codes) AS revenue_code_id"
        )
        .groupBy(*_CODE_KEY)
        .agg(F.expr("sort_array(collect_list(terms)) AS queue"))
    )
    billed_cells = (
        postings.filter(IS_REVENUE_POSTING)
        .select(*BOOK_KEY, *CELL_KEY, "gross_mny", "balance_mny", "balance_mny")
        .toDF(*BOOK_KEY, *CELL_KEY, *CELL_AMOUNT_COLUMNS)
        .distinct()
    )
    created_cells = (
        valid_discounts.filter(
            "terms.is_adjustment AND adjustment.charge_code_id IS NOT NULL"
        )
        .selectExpr(
            *BOOK_KEY,
            "adjustment.charge_code_id AS revenue_code_id",
            f"'{ADJUSTMENT_REGION}' AS region_code",
            *(f"0L AS {amount_col}" for amount_col in CELL_AMOUNT_COLUMNS),
            "terms AS opened_by",
        )
        .join(billed_cells, _CODE_KEY, "left_anti")
    )
    queue_since_creation_sql = (
        "filter(nvl(queue, array()), t -> opened_by IS NULL OR t >= opened_by)"
    )
    cells = (
        billed_cells.unionByName(created_cells, allowMissingColumns=True)
        .join(queues, _CODE_KEY, "left")
        .withColumns(
            {
                "queue": F.expr(queue_since_creation_sql),
                "is_opened": F.isnotnull("opened_by"),
            }
        )
        .drop("opened_by")
    )
    # An adjustment with no target cells fails, so it must not create a cell.
    adjusted_books = (
        cells.filter("exists(queue, t -> t.is_adjustment)").select(*BOOK_KEY).distinct()
    )
    created_cells = cells.filter("is_opened").join(
        adjusted_books, list(BOOK_KEY), "left_semi"
    )
    return cells.filter("NOT is_opened").unionByName(created_cells)


def _apply_discount_level(cells: DataFrame, share_fn: ShareFunction) -> DataFrame:
    """Apply all ready discounts, returning only the cells that had a non-empty queue."""
    pending_cells = cells.filter("size(queue) > 0").select(
        *BOOK_KEY, *CELL_KEY, *CELL_AMOUNT_COLUMNS, "is_opened", "queue"
    )
    amount = F.col("terms.amount_mny")
    balance = F.col("post_general_mny")
    discount_share = (
        F.when(F.expr("NOT applies"), None)
        .when(F.col("terms.is_adjustment"), amount)
        .when(F.expr(_IS_ELIGIBLE_CELL), share_fn(balance, F.col("pool_mny"), amount))
    )
    updated_cells = (
        pending_cells.withColumn("terms", F.col("queue")[0])
        .join(_get_ready_discounts(pending_cells), _DISCOUNT_STEP_KEY, "left")
        .withColumn("applies", F.expr("is_due IS TRUE AND reason IS NULL"))
        .withColumn("discount_mny", discount_share)
        .withColumn(
            "balance_mny", F.expr("try_add(post_general_mny, nvl(discount_mny, 0))")
        )
        .selectExpr(
            *BOOK_KEY,
            *CELL_KEY,
            "orig_revenue_mny",
            """if(applies AND NOT terms.is_general, balance_mny, post_specified_mny)
               AS post_specified_mny""",
            "balance_mny AS post_general_mny",
            "is_opened",
            "if(is_due, slice(queue, 2, size(queue)), queue) AS queue",
            "terms",
            "reason",
            """nvl2(discount_mny, array(struct(
                   terms.revenue_code_id AS discount_code_id, revenue_code_id AS charge_code_id,
                   region_code, terms.revenue_type, pool_mny, discount_mny, balance_mny,
                   is_opened AND terms.is_adjustment AS cell_created)), NULL) AS shares""",
            """if(applies AND discount_mny IS NULL, array(struct(
                   terms.revenue_code_id AS discount_code_id, revenue_code_id, region_code,
                   balance_mny)), NULL) AS skipped""",
        )
    )
    return materialise_as_parquet(updated_cells, "level")


def _get_ready_discounts(pending_cells: DataFrame) -> DataFrame:
    """Return discounts that are first in all their queues, with pool and any failure ``reason``."""
    pooled_balance_sql = "if(least(post_specified_mny, post_general_mny) > 0, nvl(post_general_mny, 0), 0)"
    eligible_balance_sql = f"if({_IS_ELIGIBLE_CELL}, post_general_mny, NULL)"

    def overflows(balance_col: str) -> Column:
        return share_overflows(
            F.col(balance_col), F.col("pool_mny"), F.col("terms.amount_mny")
        )

    failure_reason = (
        F.when(F.expr("terms.is_adjustment OR lowest IS NULL"), None)
        .when(F.col("pool_mny") == 0, FailureReason.ZERO_BASE)
        .when(F.isnull("pool_mny"), FailureReason.OUT_OF_RANGE)
        .when(overflows("lowest") | overflows("highest"), FailureReason.OUT_OF_RANGE)
    )
    return (
        pending_cells.selectExpr("*", "posexplode(queue) AS (place, terms)")
        .groupBy(*_DISCOUNT_STEP_KEY)
        .agg(
            F.expr("max(place) = 0 AS is_due"),
            F.expr(f"{checked_sum(pooled_balance_sql)} AS pool_mny"),
            F.expr(f"min({eligible_balance_sql}) AS lowest"),
            F.expr(f"max({eligible_balance_sql}) AS highest"),
        )
        .filter("is_due")
        .select(
            *_DISCOUNT_STEP_KEY, "is_due", "pool_mny", failure_reason.alias("reason")
        )
    )


def _reconcile_headers(
    headers: DataFrame, cells: DataFrame, failed_discounts: DataFrame
) -> DataFrame:
    non_default_sum_sql = wide_sum("if(is_default, 0, post_general_mny)")
    totals = cells.groupBy(*BOOK_KEY).agg(
        F.expr(f"collect_list({_CELL_STRUCT_SQL}) FILTER (WHERE is_default) AS cells"),
        F.expr(
            f"if(every(post_general_mny IS NOT NULL), {non_default_sum_sql}, NULL) AS carried_mny"
        ),
    )
    failures = failed_discounts.groupBy(*BOOK_KEY).agg(
        F.expr(
            "collect_list(struct(terms.revenue_code_id, reason)) AS discount_failures"
        )
    )
    fill_exprs = {
        "cells": "nvl(cells, array())",
        "carried_mny": f"CAST(nvl2(cells, carried_mny, 0) AS {WIDE_DECIMAL})",
        "failures": "concat(failures, nvl(discount_failures, array()))",
    }
    pages = headers.join(totals, list(BOOK_KEY), "left").join(
        failures, list(BOOK_KEY), "left"
    )
    pages = pages.withColumns({name: F.expr(sql) for name, sql in fill_exprs.items()})
    reconciled = reconciliation.reconcile(pages, carried="carried_mny")
    return reconciled.drop("carried_mny", "discount_failures")
