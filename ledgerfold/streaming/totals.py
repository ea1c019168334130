"""Running totals for the next extraction run. Each micro-batch appends only its partial sums."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.keys import BILL_KEY, EXTRACTION_KEY
from ledgerfold.operators import invoices, lines, revenue
from ledgerfold.operators.upsert import sum_by
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.sources.schemas import EXTRACTION_DDL, TableSchema
from ledgerfold.streaming.job import StreamJob

_COUNTS_SCHEMA = TableSchema(
    f"{EXTRACTION_DDL}, invoice_count bigint, last_loaded_dtm timestamp",
    key=EXTRACTION_KEY,
)
_REVENUE_SCHEMA = TableSchema(
    f"{EXTRACTION_DDL}, revenue_code_id bigint, orig_revenue_mny bigint, line_count bigint",
    key=(*EXTRACTION_KEY, "revenue_code_id"),
)


class ExtractionCounts(StreamJob):
    """Aggregate a stream of invoices into invoice counts per upcoming extraction."""

    def __init__(self, spark: SparkSession, folder: str, plan: LedgerPlan) -> None:
        super().__init__(spark, folder)
        self._plan = plan
        self._bills = self._bill_store(
            "bill_type_name string, bill_rows bigint, issue_date date",
            "issue_date",
            self._issued,
        )
        merge = partial(sum_by, key=_COUNTS_SCHEMA.key, greatest=["last_loaded_dtm"])
        self._counts = self._change_log("counts", _COUNTS_SCHEMA, merge)

    def prepare(self, documents: DataFrame) -> DataFrame:
        in_source_group = F.col("ext_group_id") == self._plan.settings.source_group
        return invoices.filter_invoices(documents.filter(in_source_group))

    def apply(self, batch: DataFrame, label: str) -> None:
        companies = self._plan.lookups.companies
        bills = invoices.join_invoices_to_bills(
            *self._bills.meet(batch), companies, F.col("ext_group_id")
        )
        self._counts.add(invoices.extraction_list(bills), label)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _issued(self) -> DataFrame:
        issue_dates = invoices.get_first_issue_dates(self._plan.tables["billsummary"])
        return self._plan.classified_bills().join(issue_dates, list(BILL_KEY))


class RevenueByCode(StreamJob):
    """Aggregate a stream of bill lines into revenue and line counts per extraction and code."""

    def __init__(self, spark: SparkSession, folder: str, plan: LedgerPlan) -> None:
        super().__init__(spark, folder)
        self._plan = plan
        invoiced_bill_ddl = f"{EXTRACTION_DDL}, invoice_rows bigint, bill_rows bigint"
        self._bills = self._bill_store(invoiced_bill_ddl, "vat_date", plan.source_bills)
        self._revenue = self._change_log(
            "revenue", _REVENUE_SCHEMA, partial(sum_by, key=_REVENUE_SCHEMA.key)
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        extractable = lines.filter_extractable_lines(
            batch, self._plan.lookups.revenue_codes
        )
        totals, bills = self._bills.meet(
            lines.aggregate_bill_totals(extractable, "revenue_code_id")
        )
        self._revenue.add(
            revenue.code_revenue(
                lines.join_totals_to_bills(totals, bills), EXTRACTION_KEY
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self._revenue.read()
