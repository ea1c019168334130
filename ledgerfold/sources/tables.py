"""The twelve billing tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.folders import Folder
from ledgerfold.sources.parquet_schemas import verify_file_schemas
from ledgerfold.sources.schemas import SOURCE_SCHEMAS

#: Broadcast thresholds: the maximum table size in Parquet bytes or in rows.
SMALL_TABLE_BYTES = 8 << 20
SMALL_TABLE_ROWS = 200_000


@dataclass(frozen=True)
class BillingTables:
    """Lazily loaded source tables, accessed by name: ``tables["billdetails"]``."""

    read: Callable[[str], DataFrame]
    #: Whether a table is known to be small enough to broadcast.
    is_small: Callable[[str], bool] = lambda name: False
    #: Reopens the same location with a mapping from logical to physical table names.
    stored_as: Callable[[Mapping[str, str]], BillingTables] | None = None
    #: If lines are clustered by bill: takes bills and their count, returns a superset of their lines.
    lines_of: Callable[[DataFrame, int], DataFrame] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        folder: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> BillingTables:
        """Load tables from ``<folder>/<name>.parquet``, applying any ``name_overrides``.

        All of a table's files are validated against its declared schema on first use.
        """

        def get_path(name: str) -> str:
            return (
                f"{folder.rstrip('/')}/{(name_overrides or {}).get(name, name)}.parquet"
            )

        @cache
        def read(name: str) -> DataFrame:
            df = spark.read.schema(SOURCE_SCHEMAS[name].ddl).parquet(get_path(name))
            verify_file_schemas(spark, get_path(name), name, SOURCE_SCHEMAS[name])
            return df

        @cache
        def is_small(name: str) -> bool:
            return Folder(spark, get_path(name)).size() <= SMALL_TABLE_BYTES

        return cls(read, is_small, partial(cls.from_parquet, spark, folder))

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> BillingTables:
        """Load tables from the session catalog, validating each against its declared schema.

        If the bill tables are bucketed by account and bill number, bill lines are not shuffled.
        """

        @cache
        def read(name: str) -> DataFrame:
            df = spark.table(f"{database}.{(name_overrides or {}).get(name, name)}")
            SOURCE_SCHEMAS[name].verify(name, df.schema)
            return df.select(*SOURCE_SCHEMAS[name].columns)

        @cache
        def is_small(name: str) -> bool:
            return read(name).limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS

        return cls(read, is_small, partial(cls.from_catalog, spark, database))

    def replace(self, **overrides: DataFrame) -> BillingTables:
        """Return a copy with the given tables overridden. Their size is treated as unknown."""
        return BillingTables(
            lambda name: overrides[name] if name in overrides else self.read(name),
            lambda name: name not in overrides and self.is_small(name),
            self.stored_as
            and (lambda names: self.stored_as(names).replace(**overrides)),
            None if "billdetails" in overrides else self.lines_of,
        )

    def with_lines(
        self, lines_df: DataFrame, lookup_lines: Callable[[DataFrame, int], DataFrame]
    ) -> BillingTables:
        """Return a copy with the given bill lines and a function to look them up by bill."""
        updated_tables = self.replace(billdetails=lines_df)
        return BillingTables(
            updated_tables.read,
            updated_tables.is_small,
            self.stored_as
            and (
                lambda names: self.stored_as(names).with_lines(lines_df, lookup_lines)
            ),
            lookup_lines,
        )

    def verify(self) -> None:
        """Eagerly validate all tables so that an invalid one fails before anything is written."""
        for name in SOURCE_SCHEMAS:
            self.read(name)
