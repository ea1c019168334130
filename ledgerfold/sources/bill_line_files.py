"""Read and write bill lines as UTF-8 CSV with a header row and quotes escaped by doubling.

An empty field is null and ``""`` is an empty string. Notes may contain line breaks, so files are
not splittable: each is read by a single task, and parallelism depends on the number of files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.schemas import SOURCE_SCHEMAS

_LINE_SCHEMA = SOURCE_SCHEMAS["billdetails"]
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_bill_lines(
    billdetails: DataFrame, path: str, lines_per_file: int = 250_000
) -> None:
    """Write bill lines to a new directory as CSV that round-trips via :func:`read_bill_lines`."""
    writer = billdetails.select(*_LINE_SCHEMA.columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=lines_per_file
    )
    writer.csv(path, lineSep="\n", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def read_bill_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a CSV export with the declared schema, failing if the header does not match.

    Malformed records are retained, with their raw text in ``unreadable_record``.
    """
    return (
        spark.read.schema(f"{_LINE_SCHEMA.ddl}, unreadable_record string")
        .options(**_CSV_OPTIONS)
        .csv(
            path,
            multiLine=True,
            lineSep=line_sep,
            enforceSchema=False,
            columnNameOfCorruptRecord="unreadable_record",
            # Spark reads "" as null by default. A unique null sentinel preserves empty strings.
            nullValue=uuid.uuid4().hex,
        )
    )
