"""Pre-run profiling of the source tables: row, null and duplicate key counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.sources.schemas import SOURCE_SCHEMAS, TableSchema
from ledgerfold.sources.tables import BillingTables


def profile_tables(tables: BillingTables) -> DataFrame:
    """Return one profile row per source table, including empty tables. Nulls compare as equal."""
    profiles = (
        _profile_table(name, tables[name], schema)
        for name, schema in SOURCE_SCHEMAS.items()
    )
    return reduce(DataFrame.union, profiles)


def _profile_table(name: str, df: DataFrame, schema: TableSchema) -> DataFrame:
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in schema.columns)
    counts = (
        df.groupBy(*schema.columns)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            *schema.key,
            "copies",
            "1 AS variants",
            f"copies * ({null_count_sql}) AS nulls",
        )
    )
    if schema.key:
        counts = counts.groupBy(*schema.key).agg(
            *(
                F.expr(f"sum({metric}) AS {metric}")
                for metric in ("copies", "variants", "nulls")
            )
        )
    return counts.selectExpr(
        f"'{name}' AS table_name",
        "nvl(sum(copies), 0) AS row_count",
        "nvl(sum(variants), 0) AS distinct_rows",
        "nvl(sum(nulls), 0) AS null_values",
        "count_if(copies > 1) AS repeated_keys",
    )
