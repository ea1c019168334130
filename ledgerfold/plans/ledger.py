"""Transform billing tables into reconciled books in one plan that scans the bill lines once.

::

    lines ---------------------------+
                                     +-- revenue slices -- classify -- validate -- route
    invoices, bills, accounts -------+                                               |
                         reconcile -- prorate -- build books -- post to regions -----+
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import booked_share, exact_share
from ledgerfold.keys import BILL_KEY, BOOK_KEY
from ledgerfold.operators import allocation, invoices, lines, revenue, widths
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.books import build_books
from ledgerfold.operators.paged_books import convert_to_pages, paged_books
from ledgerfold.operators.proration import prorate
from ledgerfold.operators.ratios import with_weights
from ledgerfold.operators.reconciliation import reconcile
from ledgerfold.operators.routing import route
from ledgerfold.operators.validation import (
    check_charge_rules,
    check_regional_names,
    validate,
)
from ledgerfold.plans.lookups import Lookups
from ledgerfold.runtime import (
    materialise_as_parquet,
    get_shuffle_partitions,
    scale_shuffle_partitions,
)
from ledgerfold.settings import BillClasses, RunSettings
from ledgerfold.sources.tables import BillingTables

#: This many bills use about 100 MB in a task's hash table.
BILLS_PER_HASH_TABLE = 500_000

#: A book is kept in one row if its maximum entry count is within this limit (about 25 MB).
ENTRIES_PER_ROW = 250_000


class LedgerPlan:
    """Ledger pipeline stages for one set of tables. Each stage consumes the previous one's output::

    plan = LedgerPlan(tables, settings)
    books = plan.books(plan.slices(plan.source_bills()))
    """

    def __init__(self, tables: BillingTables, settings: RunSettings) -> None:
        self.tables = tables
        self.settings = settings
        self.lookups = Lookups(tables, settings)
        self.share = exact_share if settings.exact_shares else booked_share

    def sized_tasks(self, table_name: str = "billsummary") -> AbstractContextManager:
        """Return a context manager that scales shuffle partitions to a table's row count."""
        df = self.tables[table_name]
        return scale_shuffle_partitions(
            df.sparkSession, 0 if self.tables.is_small(table_name) else df.count()
        )

    def lines(self, codes: DataFrame | None = None) -> DataFrame:
        """Return the revenue lines that have a known code.

        Pass ``codes`` when only a subset is needed, to avoid shuffling the other lines.
        """
        return self._extractable(self.tables["billdetails"], codes)

    def bills(
        self, documents: DataFrame, scope: Column, classes: BillClasses | None = None
    ) -> DataFrame:
        """Return the bills invoiced by ``documents``, with their extraction in the given scope."""
        classified_bills = self.classified_bills(classes)
        return invoices.join_invoices_to_bills(
            documents, classified_bills, self.lookups.companies, scope
        )

    def classified_bills(self, classes: BillClasses | None = None) -> DataFrame:
        classes = classes or self.settings.bill_classes
        return invoices.classified_bills(self.tables["billsummary"], classes)

    def source_documents(self) -> DataFrame:
        return self.tables["inv_summary"].filter(
            F.col("ext_group_id") == self.settings.source_group
        )

    def source_bills(self) -> DataFrame:
        """Return the bills extracted by a run with these settings."""
        return self.bills(self.source_documents(), F.col("ext_group_id"))

    def stored_bills(self, documents: DataFrame) -> DataFrame:
        """Eagerly materialise :meth:`bills` for each group in ``documents``, avoiding a sort."""
        join_hint = None if self.tables.is_small("billsummary") else "shuffle_hash"
        join_inputs = documents, self.classified_bills(), self.lookups.companies
        with scale_shuffle_partitions(
            documents.sparkSession, documents.count() if join_hint else 0
        ):
            bills = invoices.join_invoices_to_bills(
                *join_inputs, F.col("ext_group_id"), join_hint
            )
            return materialise_as_parquet(bills, "bills")

    def claimed_bills(self) -> DataFrame:
        """Return the bills claimed by earlier runs, using each run's group as the scope."""
        claimed_documents = self.tables["inv_summary"].filter("ext_group_id > 0")
        return self.bills(claimed_documents, F.col("ext_group_id"))

    def all_bills(self) -> DataFrame:
        """Return all invoiced bills, extracted or not, in a single scope."""
        return self.bills(self.tables["inv_summary"], F.lit("all"))

    def tagged_lines(
        self, bills: DataFrame, codes: DataFrame | None = None
    ) -> DataFrame:
        """Return the lines of the given bills, enriched with all bill columns."""
        return lines.join_lines_to_bills(
            *self._ready_to_join(partial(self._extractable, codes=codes), bills)
        )

    def judged_lines(self, bills: DataFrame) -> DataFrame:
        """Like :meth:`tagged_lines`, but add the account region and keep lines with invalid codes.

        ``bills`` is read multiple times, so the caller should materialise it first.
        """
        billdetails, join_hint = self._lines_near(bills)
        checked_lines = lines.with_code_fault(
            lines.filter_revenue_lines(billdetails), self.lookups.revenue_codes
        )
        return lines.join_lines_to_bills(
            checked_lines, self._located(bills).hint(join_hint)
        )

    def bill_codes(self, bills: DataFrame) -> DataFrame:
        """Like :meth:`tagged_lines`, but aggregate by bill and code and add the account region."""
        bill_lines, bills = self._ready_to_join(self._extractable, self._located(bills))
        return lines.join_totals_to_bills(
            lines.aggregate_bill_totals(bill_lines, "revenue_code_id"), bills
        )

    def code_revenue(
        self,
        bills: DataFrame,
        per: Sequence[str] = BOOK_KEY,
        codes: DataFrame | None = None,
    ) -> DataFrame:
        return revenue.code_revenue(self.tagged_lines(bills, codes), per)

    def slices(self, bills: DataFrame, split_all: bool = False) -> DataFrame:
        """Aggregate revenue by account region, for all codes or only those allocated that way."""
        split_codes = None if split_all else self.lookups.account_region_codes
        return revenue.aggregate_revenue_slices(
            self.tagged_lines(self._located(bills)), split_codes
        )

    def with_regions(self, df: DataFrame) -> DataFrame:
        """Add account region and sales region to a DataFrame with company and account columns."""
        return revenue.with_sales_region(self._located(df), self.lookups.sales_regions)

    def classified(self, codes: DataFrame) -> DataFrame:
        return revenue.with_code_policy(
            codes, self.lookups.revenue_codes, self.lookups.policies
        )

    def routed(self, codes: DataFrame) -> DataFrame:
        """Add the policy, validation results, route and extraction weights to each code."""
        checked_codes = check_regional_names(
            self.classified(codes), self.lookups.company_regions
        )
        checked_codes = check_charge_rules(checked_codes, self.lookups.discount_links)
        return route(validate(with_weights(checked_codes)))

    def regional_codes(self, slices: DataFrame) -> DataFrame:
        checked_slices = revenue.nullify_out_of_range(
            revenue.repartition_by_extraction(slices), revenue.SLICE_AMOUNT_COLUMNS
        )
        return revenue.aggregate_codes_with_regions(
            checked_slices, self.lookups.sales_regions
        )

    def with_company_settings(self, df: DataFrame) -> DataFrame:
        return df.join(self.lookups.company_settings, "invoicing_co_id", "left")

    def postings(self, slices: DataFrame) -> DataFrame:
        """Build the postings that allocate each code's amount, before discount proration."""
        routed_codes = self.routed(self.regional_codes(slices))
        return allocation.build_postings(
            self.with_company_settings(routed_codes), allocation.all_rules(self.share)
        )

    def books(self, slices: DataFrame) -> DataFrame:
        """Build one reconciled book for each extraction that has lines."""
        initial_books = build_books(allocation.with_balances(self.postings(slices)))
        return reconcile(prorate(initial_books, self.share))

    def paged_books(self, slices: DataFrame) -> DataFrame:
        """Like :meth:`books`, but use multiple rows per book, for books too large for one row."""
        return paged_books(allocation.with_balances(self.postings(slices)), self.share)

    def book_widths(self, slices: DataFrame) -> DataFrame:
        """Return the maximum entry count and an ``is_paged`` flag for each extraction's book."""
        lookups = self.lookups
        mapped_slices = revenue.with_sales_region(slices, lookups.sales_regions)
        width_bounds = widths.book_widths(
            mapped_slices,
            lookups.policies,
            lookups.discount_links,
            lookups.company_regions,
        )
        return width_bounds.withColumn(
            "is_paged", F.col("most_entries") > ENTRIES_PER_ROW
        )

    def fitted_books(self, slices: DataFrame) -> DataFrame:
        """Build book pages: one if a book is guaranteed to fit in a row, else as many as needed.

        Per-extraction widths are computed only if the configuration allows an oversized book.
        """
        if self.lookups.widest_book <= ENTRIES_PER_ROW:
            return convert_to_pages(self.books(slices))
        slices = materialise_as_parquet(slices, "slices")
        wide_book_keys = materialise_as_parquet(
            self.book_widths(slices).filter("is_paged").select(*BOOK_KEY), "wide-books"
        )
        single_page_books = convert_to_pages(
            self.books(slices.join(wide_book_keys, list(BOOK_KEY), "left_anti"))
        )
        if wide_book_keys.isEmpty():
            return single_page_books
        multi_page_books = self.paged_books(
            slices.join(wide_book_keys, list(BOOK_KEY), "left_semi")
        )
        return single_page_books.unionByName(multi_page_books, allowMissingColumns=True)

    def source_postings(self) -> DataFrame:
        return self.postings(self.slices(self.source_bills()))

    def source_books(self) -> DataFrame:
        return self.books(self.slices(self.source_bills()))

    def source_routes(self) -> DataFrame:
        """Return the run's routed codes, for rules that do not need account regions."""
        codes = revenue.try_aggregate_code_revenue(
            self.tagged_lines(self.source_bills())
        )
        return self.routed(
            revenue.nullify_out_of_range(
                revenue.repartition_by_extraction(codes), ["orig_revenue_mny"]
            )
        )

    def _extractable(
        self, billdetails: DataFrame, codes: DataFrame | None = None
    ) -> DataFrame:
        lookups = self.lookups
        selected_codes = (
            lookups.revenue_codes
            if codes is None
            else lookups.revenue_codes_among(codes)
        )
        return lines.filter_extractable_lines(billdetails, selected_codes)

    def _located(self, df: DataFrame) -> DataFrame:
        return revenue.with_account_region(df, self.tables["accountattributes"])

    def _ready_to_join(
        self, transform_lines: Callable[[DataFrame], DataFrame], bills: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prepare lines and bills for a shuffle join, since both sides grow with data volume.

        For a large lines table, the bills are first materialised and counted. A Bloom filter on
        their keys then drops unrelated lines before the shuffle. With a plain shuffle on each side,
        adaptive query execution can also split the skewed partition of a very large bill. If the
        lines are stored by bill, the scan is pruned to the months of these bills.
        """
        if not self._has_few_lines():
            with self.sized_tasks():
                bills = materialise_as_parquet(bills, "bills")
        billdetails, join_hint = self._lines_near(bills)
        return transform_lines(billdetails), bills.hint(join_hint)

    def _lines_near(self, bills: DataFrame) -> tuple[DataFrame, str]:
        """Return a superset of the raw lines for the materialised ``bills``, and a join hint."""
        if self._has_few_lines():
            return self.tables["billdetails"], "shuffle_hash"
        bill_count = bills.count()
        join_hint = choose_join_strategy(bill_count / get_shuffle_partitions(bills))
        read_lines = self.tables.lines_of
        billdetails = (
            read_lines(bills, bill_count) if read_lines else self.tables["billdetails"]
        )
        return bloom_semi_join(billdetails, bills, BILL_KEY, bill_count), join_hint

    def _has_few_lines(self) -> bool:
        return self.tables.is_small("billdetails") and self.tables.is_small(
            "billsummary"
        )


def choose_join_strategy(bills_per_task: float) -> str:
    """Choose shuffle hash (no sort) if each task's bills fit in memory, otherwise sort-merge."""
    return "shuffle_hash" if bills_per_task <= BILLS_PER_HASH_TABLE else "merge"
