"""Completeness checks that find records dropped between the bill lines and the register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.codes import bill_class
from ledgerfold.functions.dates import month_start, utc_date, utc_month
from ledgerfold.keys import BILL_KEY, EXTRACTION_KEY
from ledgerfold.operators import invoices, lines
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.sources.tables import BillingTables


def build_leakage_waterfall(plan: LedgerPlan) -> DataFrame:
    """Aggregate all bill lines by month and outcome: pending extraction, or the exclusion reason."""
    tables, settings = plan.tables, plan.settings
    parsed = lines.parse_lines(tables["billdetails"])
    validated = lines.with_code_fault(parsed, plan.lookups.revenue_codes).withColumns(
        {
            "line_month": utc_month(F.col("created_dtm")),
            "line_fate": F.expr(f"if({lines.IS_REVENUE}, code_fault, 'OTHER_FEED')"),
        }
    )
    is_extracted = bill_class(F.col("bill_type_id"), settings.bill_classes).isNotNull()
    bills = tables["billsummary"].select(*BILL_KEY, is_extracted.alias("is_extracted"))
    checks_passed_sql = f"""
        CASE WHEN invoicing_co_id IS NULL THEN 1
             WHEN vat_date IS NULL THEN 2
             WHEN ext_group_id IS DISTINCT FROM {settings.source_group} THEN 3
             ELSE 4 END AS tests_passed"""
    invoiced = (
        invoices.filter_invoices(tables["inv_summary"])
        .join(plan.lookups.companies, "invoicing_co_name", "left")
        .selectExpr(*BILL_KEY, checks_passed_sql)
    )
    bill_outcome_sql = """
        CASE WHEN any(is_extracted) IS NULL THEN 'NO_BILL'
             WHEN NOT any(is_extracted) THEN 'OTHER_BILL_TYPE'
             ELSE array('NO_INVOICE', 'UNKNOWN_COMPANY', 'NO_VAT_DATE', 'NOT_WAITING', 'WAITING')
                      [nvl(max(tests_passed), 0)] END AS bill_fate"""
    bill_outcomes = (
        bills.unionByName(invoiced, allowMissingColumns=True)
        .groupBy(*BILL_KEY)
        .agg(F.expr(bill_outcome_sql))
    )
    return (
        lines.aggregate_bill_totals(validated, "line_month", "line_fate")
        .join(bill_outcomes, list(BILL_KEY), "left")
        .groupBy(
            "line_month", F.expr("coalesce(line_fate, bill_fate, 'NO_BILL') AS fate")
        )
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(amount_mny) AS amount_mny"),
        )
    )


def find_three_way_mismatches(tables: BillingTables) -> DataFrame:
    """Return bills that have no lines, or do not have exactly one bill row and one invoice."""
    invoiced = invoices.filter_invoices(tables["inv_summary"]).filter(
        "bill_seq IS NOT NULL"
    )
    source_records = (
        tables["billdetails"]
        .selectExpr(
            *BILL_KEY, "'line' AS source", "nvl(sum_attr_1_value, 0) AS amount_mny"
        )
        .union(tables["billsummary"].selectExpr(*BILL_KEY, "'bill'", "0L"))
        .union(invoiced.selectExpr(*BILL_KEY, "'invoice'", "0L"))
    )
    return (
        source_records.groupBy(*BILL_KEY)
        .agg(
            F.expr("count_if(source = 'line') AS line_count"),
            F.expr("count_if(source = 'bill') AS bill_rows"),
            F.expr("count_if(source = 'invoice') AS invoice_rows"),
            F.expr("sum(amount_mny) AS amount_mny"),
        )
        .filter("line_count = 0 OR bill_rows != 1 OR invoice_rows != 1")
    )


def compute_duplicate_inflation(plan: LedgerPlan) -> DataFrame:
    """Compute how much duplicate bill and invoice rows inflate each extraction's billed total."""
    return (
        lines.aggregate_billed_totals(plan.lines(), plan.source_bills())
        .groupBy(*EXTRACTION_KEY)
        .agg(
            F.expr("sum(billed_mny) AS billed_mny"),
            F.expr("sum(amount_mny) AS single_mny"),
            F.expr("sum(billed_mny - amount_mny) AS inflation_mny"),
            F.expr("count_if(billed_lines > line_count) AS inflated_bills"),
        )
    )


def audit_register(claimed_bills: DataFrame, register: DataFrame) -> DataFrame:
    """Reconcile the extractions derived from claimed invoices against the register."""
    key = ("ext_group_id", *EXTRACTION_KEY)
    claimed = invoices.extraction_list(claimed_bills).withColumnRenamed(
        "scope", "ext_group_id"
    )
    return (
        claimed.unionByName(register.select(*key, "status"), allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.expr("sum(invoice_count) AS invoice_count"),
            F.expr("count(status) AS register_rows"),
            F.expr("""
                CASE WHEN count(invoice_count) = 0 THEN 'NO_INVOICES'
                     WHEN count(status) = 0 THEN 'UNREGISTERED'
                     WHEN NOT any(status = 'SUCCESS') THEN 'NOT_BOOKED'
                     ELSE 'OK' END AS finding"""),
        )
    )


def summarise_late_invoices(plan: LedgerPlan) -> DataFrame:
    """Build the cut-off report: invoice counts and revenue by company, VAT month and load month."""
    bill_totals = lines.aggregate_bill_totals(
        lines.filter_revenue_lines(plan.tables["billdetails"])
    )
    load_date = utc_date(F.col("loaded_dtm")).alias("load_date")
    return (
        invoices.filter_invoices(plan.tables["inv_summary"])
        .filter("vat_date IS NOT NULL")
        .join(plan.lookups.companies, "invoicing_co_name")
        .groupBy(*BILL_KEY, "invoicing_co_id", "vat_date", load_date)
        .agg(F.expr("count(*) AS invoice_rows"))
        .join(bill_totals, list(BILL_KEY), "left")
        .groupBy(
            "invoicing_co_id",
            month_start(F.col("vat_date")).alias("vat_month"),
            month_start(F.col("load_date")).alias("load_month"),
        )
        .agg(
            F.expr("sum(invoice_rows) AS invoice_count"),
            F.expr("sum(invoice_rows * nvl(amount_mny, 0)) AS amount_mny"),
            F.expr("max(datediff(load_date, vat_date)) AS max_delay_days"),
        )
    )


def find_sequence_gaps(tables: BillingTables, block_bits: int = 12) -> DataFrame:
    """Find gaps in each account's bill sequence and total the orphaned lines in each gap.

    Sequence numbers are partitioned into blocks of ``2**block_bits`` to avoid sorting all of an
    account's bills in one task. Gaps that span blocks are found from the block boundaries alone.
    """
    intervals = _build_block_intervals(tables, block_bits).filter(
        "(next_issued - 1 = issued) IS NOT TRUE"
    )
    # Bounded intervals stay partitioned by block; an account's open-ended ones share a partition.
    boundary_window = Window.partitionBy(
        "account_num", F.expr("if(issued < next_issued, block, NULL)")
    )
    preceding_blocks = boundary_window.orderBy("block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    following_blocks = boundary_window.orderBy(F.desc("block")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    gap_bounds = {
        "first_missing": F.coalesce("issued", F.max("issued").over(preceding_blocks))
        + 1,
        "last_missing": F.coalesce(
            "next_issued", F.min("first_in_block").over(following_blocks)
        )
        - 1,
    }
    return (
        intervals.withColumns(gap_bounds)
        .filter("first_missing <= last_missing")
        .groupBy("account_num", *gap_bounds)
        .agg(
            F.expr("sum(lines) AS stranded_lines"), F.expr("sum(money) AS stranded_mny")
        )
    )


def _build_block_intervals(tables: BillingTables, block_bits: int) -> DataFrame:
    """Aggregate the lines between each ``issued`` and ``next_issued`` bill number within a block.

    A bound that falls outside the block is null.
    """
    bills = tables["billsummary"].selectExpr(
        *BILL_KEY, "true AS is_bill", "0L AS money"
    )
    bill_lines = tables["billdetails"].selectExpr(
        *BILL_KEY, "false", "nvl(sum_attr_1_value, 0)"
    )
    block_window = Window.partitionBy("account_num", "block")
    last_issued = F.expr("max(if(is_issued, bill_seq, NULL))").over(
        block_window.orderBy("bill_seq")
    )
    issued_window = block_window.orderBy("issued")
    return (
        bills.union(bill_lines)
        .groupBy(*BILL_KEY)
        .agg(
            F.expr("any(is_bill) AS is_issued"),
            F.expr("count(*) AS lines"),
            F.expr("sum(money) AS money"),
        )
        .withColumn("block", F.shiftright("bill_seq", block_bits))
        .withColumn("issued", last_issued)
        .groupBy("account_num", "block", "issued")
        .agg(
            F.expr("sum(if(is_issued, 0, lines)) AS lines"),
            F.expr("sum(if(is_issued, 0, money)) AS money"),
        )
        .withColumn("next_issued", F.lead("issued").over(issued_window))
        .withColumn("first_in_block", F.min("issued").over(issued_window))
    )
