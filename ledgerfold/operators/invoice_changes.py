"""Detect source changes to invoices that a run has already claimed.

Rows have no primary key, so an update appears as a delete plus an insert. The bill key
distinguishes this from a new invoice. An invoice consists of the invoice rows of one bill, and a
*version* is the subset that shares a company name and VAT date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import BILL_KEY
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.invoices import INVOICE_TYPE, IS_INVOICE

INVOICE_KEY = ["account_num", "bill_sequence"]
VERSION_KEY = [*INVOICE_KEY, "invoicing_co_name", "vat_date"]

_CHANGE_KIND_SQL = """
    CASE WHEN min(row_change) < 0 AND max(row_change) > 0 THEN 'EDITED'
         WHEN min(row_change) < 0 THEN 'WITHDRAWN'
         WHEN max(row_change) > 0 THEN 'RESENT'
         ELSE 'TOUCHED' END"""


def with_change_kind(changes: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``claimed_group`` and ``change_kind`` to the rows of invoices claimed in ``documents``.

    ``changes`` holds stored document rows with their ``row_change``. An invoice is EDITED if one
    version lost rows and another gained some, WITHDRAWN if it only lost rows, and RESENT if it
    only gained rows. It is TOUCHED if only columns outside the version key changed.
    """
    changed_invoices = changes.filter(f"{IS_INVOICE} AND bill_sequence IS NOT NULL")
    claimed_invoices = documents.filter(f"{IS_INVOICE} AND ext_group_id > 0")
    claimed_groups = (
        bloom_semi_join(
            claimed_invoices, changed_invoices, INVOICE_KEY, changes.count()
        )
        .groupBy(*INVOICE_KEY)
        .agg(F.expr("max(ext_group_id) AS claimed_group"))
    )
    change_kinds = (
        _sum_changes_by_version(
            changed_invoices.join(claimed_groups, INVOICE_KEY), "claimed_group"
        )
        .groupBy(*INVOICE_KEY, "claimed_group")
        .agg(F.expr(_CHANGE_KIND_SQL).alias("change_kind"))
        .withColumn("invoice_type", F.lit(INVOICE_TYPE))
    )
    return changes.join(change_kinds, [*INVOICE_KEY, "invoice_type"], "left")


def get_rows_to_insert(classified_changes: DataFrame) -> DataFrame:
    """Replicate each row ``new_rows`` times. Replacements for claimed rows inherit their group."""
    group_expr = "if(change_kind IN ('EDITED', 'TOUCHED'), claimed_group, ext_group_id)"
    return replicate_rows(classified_changes, "new_rows").withColumns(
        {"received_group": F.col("ext_group_id"), "ext_group_id": F.expr(group_expr)}
    )


def replicate_rows(
    df: DataFrame, count_expr: str, chunk_size: int = 100_000
) -> DataFrame:
    """Replicate each row ``count_expr`` times, exploding in two stages to keep arrays small."""
    return (
        df.filter(f"{count_expr} > 0")
        .selectExpr(
            "*", f"explode(sequence(0, {count_expr} - 1, {chunk_size})) AS first_copy"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({chunk_size}, {count_expr} - first_copy))) AS copy",
        )
        .drop("first_copy", "copy")
    )


def changed_versions(classified_changes: DataFrame) -> DataFrame:
    """Return one row per claimed invoice version whose row count changed."""
    claimed_changes = classified_changes.filter("change_kind IS NOT NULL")
    return _sum_changes_by_version(
        claimed_changes, "claimed_group", "change_kind"
    ).filter("row_change != 0")


def with_bill_amounts(
    versions: DataFrame, bill_amounts: DataFrame, extracted_bills: DataFrame
) -> DataFrame:
    """Add each version's affected ``bill_mny`` and the amount a run rebooks, ``again_mny``.

    ``bill_amounts`` has each bill's ``bill_mny`` and its ``usable_mny`` portion;
    ``extracted_bills`` holds the run's invoiced bills with their company name.
    """
    repeat_counts = (
        extracted_bills.withColumnRenamed("bill_seq", "bill_sequence")
        .join(versions, VERSION_KEY, "left_semi")
        .groupBy(*VERSION_KEY)
        .agg(F.expr("sum(invoice_rows * bill_rows) AS repeats"))
    )
    amount_cols = {
        "bill_mny": F.expr("if(has_lines, bill_mny, 0)"),
        "again_mny": F.expr(
            "if(has_lines AND repeats > 0, try_multiply(usable_mny, repeats), 0)"
        ),
    }
    invoice_amounts = bill_amounts.withColumnsRenamed(dict(zip(BILL_KEY, INVOICE_KEY)))
    return (
        versions.join(
            invoice_amounts.withColumn("has_lines", F.lit(True)), INVOICE_KEY, "left"
        )
        .join(repeat_counts, VERSION_KEY, "left")
        .withColumns(amount_cols)
        .select(*versions.columns, *amount_cols)
    )


def _sum_changes_by_version(changes: DataFrame, *extra_keys: str) -> DataFrame:
    return changes.groupBy(*VERSION_KEY, *extra_keys).agg(
        F.expr("sum(row_change) AS row_change")
    )
