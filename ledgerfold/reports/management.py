"""Revenue reports for management. Billed revenue here includes invoices from all groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.dates import month_start
from ledgerfold.keys import COMPANY_CODE_KEY
from ledgerfold.operators.lines import aggregate_billed_totals
from ledgerfold.operators.ordering import with_running_totals
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint

#: An account gets the first tier whose limit exceeds the revenue percentage of all higher-ranked accounts.
TIER_LIMITS = {"A": 80, "B": 95}
LAST_TIER = "C"


def roll_up_gross_to_net(cells: DataFrame) -> DataFrame:
    """Sum ledger cells by company, month and region (level 0), with subtotals up to level 3."""
    dimensions = ("invoicing_co_id", "vat_month", "region_code")
    measures = {
        "gross_mny": "orig_revenue_mny",
        "specific_mny": "post_specified_mny - orig_revenue_mny",
        "general_mny": "post_general_mny - post_specified_mny",
        "net_mny": "post_general_mny",
    }
    return (
        _with_vat_month(cells)
        .rollup(*dimensions)
        .agg(
            F.expr("bit_count(grouping_id()) AS rollup_level"),
            *(F.expr(f"sum({amount}) AS {name}") for name, amount in measures.items()),
        )
        .select("rollup_level", *dimensions, *measures)
    )


def compute_code_trend(plan: LedgerPlan) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and YTD totals per company and code."""
    monthly = (
        _with_vat_month(plan.tagged_lines(plan.all_bills()))
        .groupBy(*COMPANY_CODE_KEY, "vat_month")
        .agg(F.expr("sum(billed_mny) AS revenue_mny"))
    )
    month_number = F.expr("year(vat_month) * 12 + month(vat_month)")
    previous_month_window = (
        Window.partitionBy(*COMPANY_CODE_KEY).orderBy(month_number).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(*COMPANY_CODE_KEY, F.year("vat_month")).orderBy(
        "vat_month"
    )
    return (
        monthly.withColumn(
            "previous_mny",
            F.zeroifnull(F.sum("revenue_mny").over(previous_month_window)),
        )
        .withColumn("year_to_date_mny", F.sum("revenue_mny").over(ytd_window))
        .selectExpr(
            "*", "try_divide(revenue_mny - previous_mny, abs(previous_mny)) AS growth"
        )
    )


def aggregate_account_revenue(plan: LedgerPlan) -> DataFrame:
    """Return ``revenue_mny`` per company and account, net of discounts."""
    return (
        aggregate_billed_totals(plan.lines(), plan.all_bills())
        .groupBy("invoicing_co_id", "account_num")
        .agg(F.expr("sum(billed_mny) AS revenue_mny"))
    )


def get_top_accounts(plan: LedgerPlan, top_n: int = 10) -> DataFrame:
    """Return the top accounts by revenue per company and sales region, including the null region.

    Spark applies the top-N limit in each task before the shuffle, so large regions do not cause skew.
    """
    accounts = checkpoint(
        plan.with_regions(aggregate_account_revenue(plan)).selectExpr(
            "struct(invoicing_co_id, sales_region_id) AS region",
            "account_num",
            "revenue_mny",
        )
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("revenue_mny"), "account_num"
    )
    totals = accounts.groupBy("region").agg(F.expr("sum(revenue_mny) AS region_mny"))
    return (
        accounts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals, "region")
        .select("region.*", "place", "account_num", "revenue_mny", "region_mny")
    )


def compute_revenue_concentration(accounts: DataFrame) -> DataFrame:
    """Rank and tier each company's positive-revenue accounts from :func:`aggregate_account_revenue`."""
    ranked = with_running_totals(
        accounts.filter("revenue_mny > 0"),
        group=["invoicing_co_id"],
        order=[F.desc("revenue_mny"), "account_num"],
        amount="revenue_mny",
    )
    preceding_total = F.expr("CAST(running_total - revenue_mny AS decimal(19,0))")
    total = F.expr("CAST(group_total AS decimal(19,0))")
    tiers = (
        F.when(preceding_total * 100 < total * limit, tier)
        for tier, limit in TIER_LIMITS.items()
    )
    return ranked.select(
        "invoicing_co_id",
        "account_num",
        "revenue_mny",
        "place",
        F.col("running_total").alias("running_mny"),
        F.expr("running_total / group_total AS running_share"),
        F.coalesce(*tiers, F.lit(LAST_TIER)).alias("tier"),
    )


def compute_recurring_movement(
    plan: LedgerPlan, bill_class: str = "PERIODIC"
) -> DataFrame:
    """Break down monthly recurring revenue changes into new, churn, expansion and contraction."""
    bills = plan.all_bills().filter(F.col("bill_type_name") == bill_class)
    # Emit each bill as now_mny in its month and then_mny in the next, so one groupBy pairs them.
    account_months = (
        _with_vat_month(aggregate_billed_totals(plan.lines(), bills))
        .selectExpr(
            "invoicing_co_id",
            "account_num",
            """stack(2, vat_month, billed_mny, NULL, add_months(vat_month, 1), NULL, billed_mny)
               AS (vat_month, now_mny, then_mny)""",
        )
        .groupBy("invoicing_co_id", "account_num", "vat_month")
        .agg(F.expr("sum(now_mny) AS now_mny"), F.expr("sum(then_mny) AS then_mny"))
    )
    movements = {
        "opening_mny": "then_mny",
        "gained_mny": "if(then_mny IS NULL, now_mny, 0)",
        "lost_mny": "if(now_mny IS NULL, -then_mny, 0)",
        "up_mny": "greatest(now_mny - then_mny, 0)",
        "down_mny": "least(now_mny - then_mny, 0)",
        "closing_mny": "now_mny",
    }
    # Zero-fill missing months. The last month falls after the company's final lines and is dropped.
    next_month_sql = (
        "lead(vat_month) OVER (PARTITION BY invoicing_co_id ORDER BY vat_month)"
    )
    return (
        account_months.groupBy("invoicing_co_id", "vat_month")
        .agg(
            *(
                F.expr(f"nvl(sum({amount}), 0) AS {name}")
                for name, amount in movements.items()
            )
        )
        .selectExpr("*", f"int(months_between({next_month_sql}, vat_month)) AS span")
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "invoicing_co_id",
            "add_months(vat_month, later) AS vat_month",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in movements),
        )
    )


def _with_vat_month(df: DataFrame) -> DataFrame:
    return df.withColumn("vat_month", month_start(F.col("vat_date")))
