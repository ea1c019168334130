"""Checks for configuration errors and the pending revenue that each would block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import COMPANY_CODE_KEY, EXTRACTION_KEY
from ledgerfold.operators.configuration import (
    DEFAULT_COLUMNS,
    POLICY_COLUMNS,
    criteria_region,
    with_defaults,
)
from ledgerfold.operators.invoices import filter_invoices
from ledgerfold.operators.validation import (
    collect_charge_rule_violations,
    check_charge_rules,
    check_regional_names,
)
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint


def find_unclassified_revenue(plan: LedgerPlan) -> DataFrame:
    """Return billed codes that have no policy, with revenue and account counts per extraction."""
    return (
        plan.tagged_lines(plan.source_bills(), _find_codes_without_policy(plan))
        .join(plan.lookups.policies, list(COMPANY_CODE_KEY), "left_anti")
        .groupBy(*EXTRACTION_KEY, "revenue_code_id")
        .agg(
            F.expr("sum(billed_mny) AS orig_revenue_mny"),
            F.expr("count(DISTINCT account_num) AS account_count"),
        )
        .join(plan.lookups.revenue_codes, "revenue_code_id")
        .select(
            *EXTRACTION_KEY,
            "revenue_code_id",
            "revenue_code_name",
            "orig_revenue_mny",
            "account_count",
        )
    )


def _find_codes_without_policy(plan: LedgerPlan) -> DataFrame:
    """Return codes that lack a policy for at least one company with pending documents."""
    pending_companies = (
        plan.source_documents()
        .join(plan.lookups.companies, "invoicing_co_name")
        .selectExpr("collect_set(invoicing_co_id)")
    )
    classified_by_all = (
        plan.tables["rev_criteria"]
        .groupBy("revenue_code_id")
        .agg(F.expr("collect_set(invoicing_co_id) AS classified_by"))
        .filter(
            F.size(F.array_except(pending_companies.scalar(), "classified_by")) == 0
        )
    )
    return plan.tables["revenuecode"].join(
        classified_by_all, "revenue_code_id", "left_anti"
    )


def find_misnamed_codes(plan: LedgerPlan) -> DataFrame:
    """Return each extraction's billed codes whose name lacks the required sales region."""
    named_policies = plan.lookups.policies.join(
        plan.lookups.revenue_codes, "revenue_code_id"
    )
    misnamed = check_regional_names(
        named_policies, plan.lookups.company_regions
    ).filter("bad_name")
    violation_columns = ("bad_prefix", "bad_length", "bad_region")
    return _join_billed_extractions(plan, misnamed).select(
        *EXTRACTION_KEY, "revenue_code_id", "revenue_code_name", *violation_columns
    )


def find_ambiguous_discounts(plan: LedgerPlan) -> DataFrame:
    """Return extractions that bill an account-region discount with more than one charge rule."""
    validated = check_charge_rules(plan.lookups.policies, plan.lookups.discount_links)
    return collect_charge_rule_violations(
        _join_billed_extractions(plan, validated.filter("many_charges"))
    ).drop("scope")


def _join_billed_extractions(plan: LedgerPlan, policies: DataFrame) -> DataFrame:
    """Join each given policy to the pending extractions that bill its code."""
    return plan.code_revenue(plan.source_bills(), codes=policies).join(
        policies, list(COMPANY_CODE_KEY)
    )


def find_unmapped_accounts(plan: LedgerPlan) -> DataFrame:
    """Return accounts that have no sales region but are billed a code allocated by account region."""
    reason = F.expr("""
        CASE WHEN has_attributes IS NULL THEN 'NO_ATTRIBUTES'
             WHEN account_region IS NULL THEN 'NO_REGION'
             ELSE 'UNMAPPED' END AS problem""")
    return (
        _find_unmapped_lines(plan)
        .groupBy("invoicing_co_id", "account_num", reason, "account_region")
        .agg(
            F.expr("sum(billed_mny) AS amount_mny"),
            F.expr("count(DISTINCT bill_type_name, vat_date) AS extraction_count"),
        )
    )


def find_unmapped_regions(plan: LedgerPlan) -> DataFrame:
    """Return each company's missing region mappings, with affected account counts and amounts."""
    return (
        _find_unmapped_lines(plan)
        .filter("has_attributes")
        .groupBy("invoicing_co_id", "account_region")
        .agg(
            F.expr("count(DISTINCT account_num) AS account_count"),
            F.expr("count(DISTINCT bill_type_name, vat_date) AS extraction_count"),
            F.expr("sum(billed_mny) AS amount_mny"),
        )
    )


def _find_unmapped_lines(plan: LedgerPlan) -> DataFrame:
    """Return pending lines allocated by account region whose account has no sales region."""
    lookups = plan.lookups
    unmapped_bills = plan.with_regions(plan.source_bills()).filter(
        "sales_region_id IS NULL"
    )
    account_policies = lookups.policies.filter(
        "region_criteria = 3 AND revenue_type IN ('RE', 'DS')"
    )
    return plan.tagged_lines(unmapped_bills, account_policies).join(
        account_policies, list(COMPANY_CODE_KEY), "left_semi"
    )


def audit_configuration(plan: LedgerPlan) -> DataFrame:
    """Return one row per policy and finding, billed or not, with pending line counts and amounts."""
    findings = checkpoint(check_policies(plan))
    pending_revenue = plan.code_revenue(
        plan.source_bills(), per=["invoicing_co_id"], codes=findings
    )
    return findings.join(pending_revenue, list(COMPANY_CODE_KEY), "left").selectExpr(
        *COMPANY_CODE_KEY,
        "finding",
        "nvl(line_count, 0) AS line_count",
        "nvl(orig_revenue_mny, 0) AS waiting_mny",
    )


def check_policies(plan: LedgerPlan) -> DataFrame:
    """Return policy validation findings per company and code, reading only the configuration."""
    lookups = plan.lookups
    policy_struct = f"struct({', '.join(POLICY_COLUMNS)})"
    conflicts = (
        plan.tables["rev_criteria"]
        .groupBy(*COMPANY_CODE_KEY)
        .agg(F.expr(f"min({policy_struct}) != max({policy_struct}) AS has_conflict"))
    )
    revenue_policies = lookups.policies.filter("revenue_type = 'RE'")
    non_revenue_charge_counts = (
        plan.tables["discount_rules"]
        .withColumnRenamed("charge_revenue_code_id", "revenue_code_id")
        .filter("revenue_code_id IS NOT NULL")
        .join(revenue_policies, list(COMPANY_CODE_KEY), "left")
        .groupBy(
            "invoicing_co_id", F.expr("discount_revenue_code_id AS revenue_code_id")
        )
        .agg(F.expr("count_if(has_policy IS NULL) AS odd_charges"))
    )
    is_discount = F.expr("revenue_type IN ('DS', 'DG')")
    needs_region = F.expr("revenue_type = 'RE' AND region_criteria > 5")
    checks = {
        "CONFLICTING_POLICY": F.col("has_conflict"),
        "UNKNOWN_CODE": F.col("revenue_code_name").isNull(),
        "NO_RULE": is_discount & F.col("odd_charges").isNull(),
        "CHARGE_NOT_REVENUE": is_discount & (F.col("odd_charges") > 0),
        "NO_CRITERIA_REGION": needs_region & criteria_region().isNull(),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        conflicts.join(lookups.policies, list(COMPANY_CODE_KEY))
        .join(non_revenue_charge_counts, list(COMPANY_CODE_KEY), "left")
        .join(lookups.revenue_codes, "revenue_code_id", "left")
        .join(lookups.company_regions, "invoicing_co_id", "left")
        .select(*COMPANY_CODE_KEY, F.explode(findings).alias("finding"))
    )


def get_defaults_by_vat_date(plan: LedgerPlan) -> DataFrame:
    """Return the defaults effective on invoice VAT dates, flagging those current on the run date.

    Invoices are pre-aggregated so the as-of lookup processes one row per company and day.
    """
    lookups = plan.lookups
    daily_counts = (
        filter_invoices(plan.tables["inv_summary"])
        .filter("vat_date IS NOT NULL")
        .join(lookups.companies, "invoicing_co_name")
        .groupBy("invoicing_co_id", "vat_date")
        .agg(F.expr("count(*) AS invoices"))
    )
    defaults_struct = f"struct({', '.join(DEFAULT_COLUMNS)})"
    current_defaults = lookups.company_settings.selectExpr(
        "invoicing_co_id", f"{defaults_struct} AS on_run_date"
    )
    return (
        with_defaults(
            daily_counts, lookups.variables, F.col("vat_date"), plan.settings.variables
        )
        .groupBy("invoicing_co_id", *DEFAULT_COLUMNS)
        .agg(
            F.expr("sum(invoices) AS invoice_count"),
            F.expr("min(vat_date) AS first_vat_date"),
            F.expr("max(vat_date) AS last_vat_date"),
        )
        .join(current_defaults, "invoicing_co_id")
        .selectExpr(
            "* EXCEPT (on_run_date)", f"{defaults_struct} <=> on_run_date AS is_current"
        )
    )
