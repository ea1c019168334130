"""A provisional ledger that is updated incrementally as invoices arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.keys import BILL_KEY, EXTRACTION_KEY
from ledgerfold.operators import invoices, lines, revenue
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.reconciliation import ledger
from ledgerfold.plans.ledger import LedgerPlan, choose_join_strategy
from ledgerfold.runtime import materialise_as_parquet, get_shuffle_partitions
from ledgerfold.sources.schemas import EXTRACTION_DDL, LEDGER_SCHEMA, TableSchema
from ledgerfold.streaming.job import StreamJob

_BILL_DDL = (
    "bill_type_name string, bill_rows bigint, issue_date date, account_region string, "
    "has_attributes boolean"
)
_LINE_TOTALS_SCHEMA = TableSchema(
    "account_num string, bill_seq bigint, revenue_code_id bigint, amount_mny bigint, "
    "line_count bigint, issue_date date, issue_month date"
)
_SLICE_SCHEMA = TableSchema(
    f"scope bigint, {EXTRACTION_DDL}, revenue_code_id bigint, account_region string, "
    "billed_mny bigint, regional_mny bigint"
)
_CELL_SCHEMA = TableSchema(f"{LEDGER_SCHEMA.ddl}, version int")


class ProvisionalLedger(StreamJob):
    """Maintain the ledger that a batch run over all invoices streamed so far would produce.

    Bill lines are read and shuffled once per job, then stored clustered by their bill's first
    issue date. Each batch reads only the issue dates of its own bills.

    Revenue slices are additive, so each batch simply appends its own. Ledger cells are not: one
    invoice can change every allocation in its extraction, or cause it to fail. Extractions affected
    by a batch are therefore reallocated from their slices and appended as a new version.

    The static tables are assumed not to change. If they do, restart the job in a new directory.
    """

    def __init__(self, spark: SparkSession, folder: str, plan: LedgerPlan) -> None:
        super().__init__(spark, folder)
        self._plan = plan
        self._bills = self._bill_store(_BILL_DDL, "issue_date", self._described_bills)
        self._line_totals = self._table(
            "line-totals", _LINE_TOTALS_SCHEMA, partition_by="issue_month"
        )
        self._slices = self._change_log("slices", _SLICE_SCHEMA, revenue.merged_slices)
        self._cells = self._change_log("ledger", _CELL_SCHEMA, _filter_latest_versions)

    def prepare(self, documents_df: DataFrame) -> DataFrame:
        in_source_group = F.col("ext_group_id") == self._plan.settings.source_group
        return invoices.filter_invoices(documents_df.filter(in_source_group))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        lookups = self._plan.lookups
        scope = F.col("ext_group_id")
        bills_df = invoices.join_invoices_to_bills(
            *self._bills.meet(batch_df), lookups.companies, scope
        )
        bills_df = materialise_as_parquet(
            bills_df.filter("vat_date IS NOT NULL"), "bills"
        )
        bill_count, issue_dates, vat_dates = bills_df.selectExpr(
            "count(*)", "collect_set(issue_date)", "collect_set(vat_date)"
        ).first()
        if not bill_count:
            return
        totals_df = bloom_semi_join(
            self._totals_of(issue_dates), bills_df, BILL_KEY, bill_count
        )
        joined_df = lines.join_totals_to_bills(
            totals_df, _with_join_hint(bills_df, bill_count)
        )
        self._slices.add(
            revenue.aggregate_revenue_slices(joined_df, lookups.account_region_codes),
            label,
        )

        affected_keys_df = bills_df.select(*EXTRACTION_KEY).distinct()
        slices_df = self._slices.read(F.expr(_is_among("vat_date", vat_dates)))
        allocations_df = self._plan.fitted_books(
            slices_df.join(affected_keys_df, list(EXTRACTION_KEY))
        )
        recomputed_df = ledger(allocations_df, EXTRACTION_KEY)
        # Add a marker row per extraction so that a version with no cells still supersedes older ones.
        versions_df = recomputed_df.unionByName(
            affected_keys_df, allowMissingColumns=True
        )
        self._cells.add(
            versions_df.withColumn("version", F.lit(self._cells.version())), label
        )

    def result(self) -> DataFrame:
        return self._cells.read().filter("revenue_code_id IS NOT NULL").drop("version")

    def _totals_of(self, issue_dates: list[date]) -> DataFrame:
        if not self._line_totals.exists():
            # Bills have roughly one line per code, so pre-aggregating is not worth the shuffle.
            # Materialising the dates lets adaptive execution split partitions skewed by huge bills.
            issue_dates_df = materialise_as_parquet(self._issue_dates(), "issue-dates")
            dated_lines_df = (
                self._plan.lines()
                .join(
                    _with_join_hint(issue_dates_df, issue_dates_df.count()),
                    list(BILL_KEY),
                )
                .withColumn("line_count", F.lit(1).cast("bigint"))
                .withColumn("issue_month", month_start(F.col("issue_date")))
            )
            self._line_totals.replace(
                dated_lines_df.sortWithinPartitions("issue_month", "issue_date")
            )
        issue_months = {day.replace(day=1) for day in issue_dates}
        return self._line_totals.read(issue_months).filter(
            _is_among("issue_date", issue_dates)
        )

    def _described_bills(self) -> DataFrame:
        bills_df = self._plan.classified_bills().join(
            self._issue_dates(), list(BILL_KEY)
        )
        return revenue.with_account_region(
            bills_df, self._plan.tables["accountattributes"]
        )

    def _issue_dates(self) -> DataFrame:
        return invoices.get_first_issue_dates(self._plan.tables["billsummary"])


def _with_join_hint(bills_df: DataFrame, bill_count: int) -> DataFrame:
    return bills_df.hint(
        choose_join_strategy(bill_count / get_shuffle_partitions(bills_df))
    )


def _is_among(column: str, dates: list[date]) -> str:
    return f"""{column} IN ({", ".join(f"DATE '{day}'" for day in dates)})"""


def _filter_latest_versions(cells: DataFrame) -> DataFrame:
    latest_version = F.max("version").over(Window.partitionBy(*EXTRACTION_KEY))
    return (
        cells.withColumn("latest", latest_version)
        .filter("version = latest")
        .drop("latest")
    )
