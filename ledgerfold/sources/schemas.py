"""Explicit schemas for the tables that the library reads and writes. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class TableSchema:
    #: ``name type`` pairs, separated by a comma and a space.
    ddl: str
    #: Logical primary key columns. Real data may still contain duplicate keys.
    key: tuple[str, ...] = ()
    #: Event-time column, for tables that are also read as streams.
    time_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).filter("false")

    def verify(self, table_name: str, actual_schema: StructType) -> None:
        """Raise :class:`SchemaMismatchError` listing any mismatches. Extra columns are allowed."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"column {name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in self.types.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"table {table_name}: {'; '.join(mismatches)}")


SOURCE_SCHEMAS = {
    "billdetails": TableSchema(
        "account_num string, bill_seq bigint, group_attr_1 string, revenue_feed_id int, "
        "sum_attr_1_value bigint, line_text string, created_dtm timestamp",
        time_column="created_dtm",
    ),
    "billsummary": TableSchema(
        "account_num string, bill_seq bigint, bill_type_id int, bill_dtm timestamp",
        key=("account_num", "bill_seq"),
        time_column="bill_dtm",
    ),
    "inv_summary": TableSchema(
        "account_num string, bill_sequence bigint, invoicing_co_name string, vat_date date, "
        "ext_group_id bigint, invoice_type string, loaded_dtm timestamp",
        key=("account_num", "bill_sequence", "invoice_type"),
        time_column="loaded_dtm",
    ),
    "accountattributes": TableSchema(
        "account_num string, region string", key=("account_num",)
    ),
    "invoicingcompany": TableSchema(
        "invoicing_co_id bigint, invoicing_co_name string", key=("invoicing_co_id",)
    ),
    "revenuecode": TableSchema(
        "revenue_code_id bigint, revenue_code_name string", key=("revenue_code_id",)
    ),
    "rev_criteria": TableSchema(
        "invoicing_co_id bigint, revenue_code_id bigint, derive_ratio_use string, "
        "region_criteria int, revenue_type string",
        key=("invoicing_co_id", "revenue_code_id"),
    ),
    "company_regions": TableSchema(
        "invoicing_co_id bigint, region_id string, region_criteria int, revenue_type string"
    ),
    "region_map": TableSchema(
        "region_code string, invoicing_co_id bigint, sales_region_id string",
        key=("region_code", "invoicing_co_id"),
    ),
    "discount_rules": TableSchema(
        "discount_revenue_code_id bigint, charge_revenue_code_id bigint, invoicing_co_id bigint"
    ),
    "config_variables": TableSchema(
        "module string, name string, integer_value bigint, string_value string, "
        "effective_date date, expired_date date",
        key=("module", "name", "effective_date"),
    ),
    "audit_rev_ext": TableSchema(
        "extraction_seq string, ext_group_id bigint, invoicing_co_id bigint, extraction_dat date, "
        "vat_date date, bill_type_name string, status string",
        key=("extraction_seq",),
    ),
}

#: Schema of the register maintained by runs. ``processed_group`` identifies the run that processed
#: the extraction; it differs from ``ext_group_id`` for extractions left by an interrupted run.
#: A rerun records its date and the prior status on each extraction that it invalidates.
REGISTER_SCHEMA = TableSchema(
    SOURCE_SCHEMAS["audit_rev_ext"].ddl
    + ", invoice_count bigint, tot_revenue_mny bigint, processed_group bigint"
    + ", invalidated_dat date, prior_status string",
    key=("extraction_seq",),
)

EXTRACTION_DDL = "invoicing_co_id bigint, bill_type_name string, vat_date date"
_CELL_DDL = (
    "revenue_code_id bigint, region_code string, orig_revenue_mny bigint, "
    "post_specified_mny bigint, post_general_mny bigint"
)
_AUDIT_KEY_DDL = "ext_group_id bigint, extraction_seq string, "

LEDGER_SCHEMA = TableSchema(f"{EXTRACTION_DDL}, {_CELL_DDL}")

#: Audit tables written alongside the register. Every row carries its run's group ID.
AUDIT_SCHEMAS = {
    "audit_revcode": TableSchema(
        _AUDIT_KEY_DDL
        + "revenue_code_id bigint, revenue_code_name string, orig_revenue_mny bigint, "
        "derive_ratio_use string, region_criteria int, revenue_type string"
    ),
    "audit_ratio": TableSchema(
        _AUDIT_KEY_DDL + "region_code string, region_mny bigint"
    ),
    "audit_byregion": TableSchema(_AUDIT_KEY_DDL + _CELL_DDL),
    "audit_rev_disc": TableSchema(
        _AUDIT_KEY_DDL
        + "discount_code_id bigint, charge_code_id bigint, region_code string, "
        "revenue_type string, discount_mny bigint, balance_mny bigint"
    ),
    "failure_log": TableSchema(
        _AUDIT_KEY_DDL + "revenue_code_id bigint, reason string, detail string"
    ),
    "warning_log": TableSchema(
        _AUDIT_KEY_DDL
        + "warning string, discount_code_id bigint, revenue_code_id bigint, "
        "region_code string, amount_mny bigint"
    ),
    "rejected_lines": TableSchema(
        _AUDIT_KEY_DDL
        + "account_num string, bill_seq bigint, group_attr_1 string, reason string, "
        "line_count bigint, rejected_mny bigint"
    ),
    "line_control": TableSchema(
        "ext_group_id bigint, accepted_lines bigint, accepted_mny bigint, rejected_lines bigint, "
        "rejected_mny bigint"
    ),
    # Written by reruns only. ``entry_group_id`` is the group of the entry's own extraction.
    "rerun_journal": TableSchema(
        f"{_AUDIT_KEY_DDL}entry_kind string, entry_group_id bigint, {LEDGER_SCHEMA.ddl}"
    ),
}

#: Changes to claimed invoices. A run that extracts nothing shares its group ID with the next run,
#: so ``run_number`` is also needed to identify the run that detected a change.
INVOICE_CHANGE_SCHEMA = TableSchema(
    "run_number int, ext_group_id bigint, found_dat date, account_num string, "
    "bill_sequence bigint, invoicing_co_name string, vat_date date, claimed_group bigint, "
    "change_kind string, row_change bigint, bill_mny bigint, again_mny bigint"
)
