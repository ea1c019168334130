"""Test data builder for small billing tables. All companies, accounts and amounts are synthetic."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.queries.runs import REPAIRED_TABLES
from ledgerfold.settings import RunSettings
from ledgerfold.sources.schemas import SOURCE_SCHEMAS
from ledgerfold.sources.tables import BillingTables

SETTINGS = RunSettings(date(2025, 1, 6))
DISTANT_PAST_DATE = date(2020, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_timestamp(day_number: int = 1, **offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day_number - 1, **offset
    )


def write_rows(path: Path, table: str, rows: list[tuple]) -> str:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in SOURCE_SCHEMAS[table].types.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


class Billing:
    """Builder for the twelve source tables. Rows are tuples in schema column order."""

    COMPANIES = (2, 3, 4, 9)

    def __init__(self) -> None:
        self.rows = {name: [] for name in SOURCE_SCHEMAS}

    @classmethod
    def configured(cls) -> "Billing":
        """Set up four companies with sales regions 01 (north, east) and 02 (south), no codes."""
        billing = cls()
        for company in cls.COMPANIES:
            billing.add("invoicingcompany", (company, f"Company {company}"))
            billing.add(
                "company_regions",
                (company, "01", None, None),
                (company, "02", None, None),
            )
            for region, sales_region in {
                "north": "01",
                "east": "01",
                "south": "02",
            }.items():
                billing.add("region_map", (region, company, sales_region))
        return billing.variable("DISC_ADJ_REVENUE", text="90,91")

    def add(self, table: str, *rows: tuple) -> "Billing":
        self.rows[table] += rows
        return self

    def variable(
        self, name, number=None, text=None, since=DISTANT_PAST_DATE, until=None
    ) -> "Billing":
        return self.add(
            "config_variables", ("REVEXT", name, number, text, since, until)
        )

    def code(self, code, criteria, kind, name=None, ratio="N", charges=()) -> "Billing":
        """Add a revenue code with the same policy and discount rules in every company."""
        self.add("revenuecode", (code, name or f"Code {code}"))
        for company in self.COMPANIES:
            self.add("rev_criteria", (company, code, ratio, criteria, kind))
            self.add("discount_rules", *((code, charge, company) for charge in charges))
        return self

    def bill(
        self,
        vat_day,
        amounts,
        company=2,
        region="north",
        bill_type=1,
        group=0,
        document="IN",
    ) -> "Billing":
        """Add an invoiced bill for a new account. ``region=...`` omits the account attributes."""
        account = f"{len(self.rows['billsummary']):06d}"
        issued_at = make_timestamp(vat_day or 1)
        self.add("billsummary", (account, 1, bill_type, issued_at))
        issuer = f"Company {company}"
        vat_date = vat_day and day(vat_day)
        self.add(
            "inv_summary", (account, 1, issuer, vat_date, group, document, issued_at)
        )
        for code, amount in amounts.items():
            self.add(
                "billdetails", (account, 1, str(code), -1, amount, None, issued_at)
            )
        return (
            self if region is ... else self.add("accountattributes", (account, region))
        )

    def save(self, folder: Path, mended: "Billing | None" = None) -> str:
        """Write all source tables, plus repaired config tables from ``mended`` (default: self)."""
        for table, name in REPAIRED_TABLES.items():
            write_rows(folder / f"{name}.parquet", table, (mended or self).rows[table])
        for table, rows in self.rows.items():
            write_rows(folder / f"{table}.parquet", table, rows)
        return str(folder)

    def tables(self, spark, folder: Path) -> BillingTables:
        return BillingTables.from_parquet(spark, self.save(folder))

    def plan(self, spark, folder: Path, settings: RunSettings = SETTINGS) -> LedgerPlan:
        return LedgerPlan(self.tables(spark, folder), settings)
