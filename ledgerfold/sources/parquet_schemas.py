"""Validate every file of a Parquet table against the declared schema.

Spark infers a table's schema from one file and reads columns missing from other files as null,
which would silently understate booked amounts. Batch tables are validated up front on the
executors, using the file footers. Streaming files are validated as they are read.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructField, StructType

from ledgerfold.sources.folders import Folder
from ledgerfold.sources.schemas import TableSchema

#: A sentinel value for each data type, outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff'",
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "date": "DATE '+99999-01-01'",
    "timestamp": "TIMESTAMP '+99999-01-01 00:00:00Z'",
}


def verify_file_schemas(
    spark: SparkSession, path: str, table: str, schema: TableSchema
) -> None:
    """Raise ``SchemaMismatchError`` if any file has a missing column or a type mismatch."""
    version = Folder(spark, path).file_version()
    if version is not None:
        schema.verify(table, _read_file_schema(spark, path, version))
        return
    for actual_schema in _merge_schemas_or_find_conflict(spark, path):
        schema.verify(table, actual_schema)
    for (file,) in _find_files_missing_columns(spark, path, schema).toLocalIterator():
        schema.verify(f"{table}, file {file}", spark.read.parquet(unquote(file)).schema)


def read_validated_stream(
    reader: DataStreamReader, path: str, table: str, schema: TableSchema
) -> DataFrame:
    """Stream the Parquet files in ``path``.

    Using a column that is missing from a file fails the batch with an error naming the column.
    """

    def validate_column(name: str, dtype: str) -> Column:
        error_expr = F.raise_error(f"{table}: a file in {path} lacks the column {name}")
        is_missing = F.expr(f"{name} <=> {_MISSING_COLUMN_SENTINELS[dtype]}")
        return F.when(is_missing, error_expr).otherwise(F.col(name)).alias(name)

    df = reader.schema(_with_sentinel_defaults(schema)).parquet(path)
    return df.select(
        *(validate_column(name, dtype) for name, dtype in schema.types.items())
    )


def _with_sentinel_defaults(schema: TableSchema) -> StructType:
    """Build a read schema in which missing columns default to a sentinel instead of null."""
    return StructType(
        [
            StructField(
                name,
                DataType.fromDDL(dtype),
                metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
            )
            for name, dtype in schema.types.items()
        ]
    )


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Read a file's schema, caching the result per file ``version``."""
    return spark.read.parquet(path).schema


def _merge_schemas_or_find_conflict(spark: SparkSession, path: str) -> list[StructType]:
    """Return the merged schema of all files, or two schemas with conflicting column types."""
    try:
        return [spark.read.parquet(path, mergeSchema=True).schema]
    except Py4JJavaError as error:
        conflicting_ddls = re.findall(r'"(STRUCT<.*>)"', str(error))
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or not conflicting_ddls:
            raise
        return [DataType.fromDDL(ddl) for ddl in set(conflicting_ddls)]


def _find_files_missing_columns(
    spark: SparkSession, path: str, schema: TableSchema
) -> DataFrame:
    """Return the paths of files in which any column reads as its sentinel.

    Files that contain the column are skipped using Parquet statistics. Legacy INT96 timestamps
    have no statistics, so timestamp columns are checked in a separate scan.
    """
    df = spark.read.schema(_with_sentinel_defaults(schema)).parquet(path)
    predicates: dict[bool, list[str]] = {}
    for name, dtype in schema.types.items():
        predicates.setdefault(dtype == "timestamp", []).append(
            f"{name} <=> {_MISSING_COLUMN_SENTINELS[dtype]}"
        )
    scans = (
        df.filter(" OR ".join(p)).select("_metadata.file_path")
        for p in predicates.values()
    )
    return reduce(DataFrame.union, scans).distinct()
