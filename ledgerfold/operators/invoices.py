"""Select a run's invoices, derive their extractions and reassign their extraction group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_date
from ledgerfold.keys import BILL_KEY, BOOK_KEY
from ledgerfold.settings import PARKED_GROUP, BillClasses

#: The document type of an invoice. Other types, such as credit and debit notes, are not extracted.
INVOICE_TYPE = "IN"
IS_INVOICE = f"invoice_type = '{INVOICE_TYPE}'"


def filter_invoices(documents: DataFrame) -> DataFrame:
    """Filter tax documents to invoices and rename their join key to match the bills."""
    return documents.filter(IS_INVOICE).withColumnRenamed("bill_sequence", "bill_seq")


def classified_bills(billsummary: DataFrame, classes: BillClasses) -> DataFrame:
    """Return one row per bill and class. Grouping by bill alone lets the join reuse the shuffle."""
    bill_type = F.col("bill_type_id")
    counts_by_class = F.map_from_arrays(
        F.lit(list(classes)),
        F.array(*(F.count_if(bill_type.isin(*types)) for types in classes.values())),
    )
    return (
        billsummary.filter(
            bill_type.isin([t for types in classes.values() for t in types])
        )
        .groupBy(*BILL_KEY)
        .agg(counts_by_class.alias("rows_by_class"))
        .selectExpr(
            *BILL_KEY, "explode_outer(rows_by_class) AS (bill_type_name, bill_rows)"
        )
        .filter("bill_rows > 0")
    )


def get_first_issue_dates(billsummary: DataFrame) -> DataFrame:
    """Return each bill's earliest ``issue_date``, in UTC."""
    return billsummary.groupBy(*BILL_KEY).agg(
        utc_date(F.min("bill_dtm")).alias("issue_date")
    )


def join_invoices_to_bills(
    documents: DataFrame,
    bills: DataFrame,
    companies: DataFrame,
    scope: Column,
    join_hint: str | None = None,
) -> DataFrame:
    """Join invoices to :func:`classified_bills`, returning one row per bill and extraction.

    Duplicate invoice and bill rows multiply a bill's amount. They are counted in
    ``invoice_rows`` and ``bill_rows`` instead of being joined pairwise, which avoids join
    fan-out. ``loaded_dtm`` comes from the latest invoice. ``scope`` is evaluated on the
    documents, and ``join_hint`` applies to their side of the join.
    """
    invoices = (
        filter_invoices(documents)
        .join(companies, "invoicing_co_name")
        .groupBy(*BILL_KEY, scope.alias("scope"), "invoicing_co_id", "vat_date")
        .agg(
            F.expr("count(*) AS invoice_rows"), F.expr("max(loaded_dtm) AS loaded_dtm")
        )
    )
    return (invoices.hint(join_hint) if join_hint else invoices).join(
        bills, list(BILL_KEY)
    )


def extraction_list(bills: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`join_invoices_to_bills` to one row per extraction.

    An extraction with no VAT date has an invoice count of zero.
    """
    return bills.groupBy(*BOOK_KEY).agg(
        F.expr(
            "sum(if(vat_date IS NULL, 0, invoice_rows * bill_rows)) AS invoice_count"
        ),
        F.expr("max(loaded_dtm) AS last_loaded_dtm"),
    )


def park_non_invoices(documents: DataFrame, source_group: int) -> DataFrame:
    """Move a group's non-invoice documents to the parked group, except those with a null type."""
    return _reassign_group(documents, ~F.expr(IS_INVOICE), source_group, PARKED_GROUP)


def claim_invoices(
    documents: DataFrame, source_group: int, new_group: int
) -> DataFrame:
    """Move all of a group's invoices to the run's group, whether or not they were booked."""
    return _reassign_group(documents, F.expr(IS_INVOICE), source_group, new_group)


def _reassign_group(
    documents: DataFrame, condition: Column, source_group: int, target_group: int
) -> DataFrame:
    group_id = F.col("ext_group_id")
    new_group_id = F.when(
        condition & (group_id == source_group), target_group
    ).otherwise(group_id)
    return documents.withColumn("ext_group_id", new_group_id)
