"""Historical bill lines, partitioned by month so that a run reads only the partitions it needs.

A line's timestamp does not reliably date its bill, so lines are partitioned by the month in which
the bill was first issued. An index records every partition containing lines for a bill. Pruning
uses only this index, so runs still find all lines after the bill table has been corrected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.keys import BILL_KEY
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.invoices import get_first_issue_dates
from ledgerfold.runtime import materialise_as_parquet
from ledgerfold.sources.lease import WriterLease
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.sources.stored_table import StoredTable
from ledgerfold.sources.tables import BillingTables

_LINE_SCHEMA = SOURCE_SCHEMAS["billdetails"]
_ARCHIVE_SCHEMA = TableSchema(f"{_LINE_SCHEMA.ddl}, issue_month date")
_INDEX_ENTRY_SCHEMA = TableSchema(
    "account_num string, bill_seq bigint, issue_month date"
)


class LineArchive:
    """A partitioned archive of bill lines stored under ``path``.

    Lines with no matching bill go in the null partition, which every run reads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lease = WriterLease(spark, f"{path}/lease")
        fence = self._lease.confirm
        self._lines = StoredTable(
            spark, f"{path}/lines", _ARCHIVE_SCHEMA, "issue_month", fence=fence
        )
        self._directory = StoredTable(
            spark, f"{path}/directory", _INDEX_ENTRY_SCHEMA, fence=fence
        )

    def file(
        self,
        delivery_id: str,
        lines: DataFrame,
        billsummary: DataFrame,
        take_over: bool = False,
    ) -> None:
        """Append lines to the archive. Idempotent per ``delivery_id``.

        Previously unmatched lines whose bill has since arrived move to their month's partition.
        """
        with self._lease.held(take_over):
            if self._lines.has_applied(delivery_id):
                return
            unmatched_lines = self._lines.read([None]).drop("issue_month")
            pending_lines = lines.select(*_LINE_SCHEMA.columns).union(unmatched_lines)
            bills = materialise_as_parquet(
                pending_lines.select(*BILL_KEY).distinct(), "arriving-bills"
            )
            issue_dates = get_first_issue_dates(
                bloom_semi_join(billsummary, bills, BILL_KEY, bills.count())
            )
            index_entries = issue_dates.join(bills, list(BILL_KEY)).select(
                *BILL_KEY, month_start(F.col("issue_date")).alias("issue_month")
            )
            index_entries = materialise_as_parquet(index_entries, "bill-months")
            # Write the index first: an extra entry only slows reads, a missing one drops revenue.
            self._directory.append(index_entries)
            lines_with_month = pending_lines.join(index_entries, list(BILL_KEY), "left")
            self._lines.replace_partitions([None], lines_with_month, label=delivery_id)

    def lines(self) -> DataFrame:
        """Return all archived lines with their ``issue_month``."""
        return self._lines.read()

    def months_of(self, bills: DataFrame, bill_count: int) -> list[date | None]:
        """Return None and every month with lines for ``bills``, which has ``bill_count`` rows."""
        entries = bloom_semi_join(self._directory.read(), bills, BILL_KEY, bill_count)
        months = (
            entries.join(bills, list(BILL_KEY), "left_semi")
            .select("issue_month")
            .distinct()
        )
        return [None, *sorted(month for (month,) in months.collect())]

    def lines_of(self, bills: DataFrame, bill_count: int) -> DataFrame:
        """Return a superset of the bills' lines without listing or reading other partitions."""
        return self._lines.read(self.months_of(bills, bill_count)).drop("issue_month")

    def serving(self, tables: BillingTables) -> BillingTables:
        """Return ``tables`` with ``billdetails`` backed by this archive."""
        if not self._lines.exists():
            raise FileNotFoundError(f"no lines have been filed in {self._lines.path}")
        return tables.with_lines(self.lines().drop("issue_month"), self.lines_of)
