"""Maintain the extraction register: assign sequence numbers and record processing results.

The register has one row per company, bill class, VAT date and run, regardless of invoice count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.arrays import sum_array
from ledgerfold.functions.codes import extraction_seq, parse_extraction_seq
from ledgerfold.functions.wide import checked_sum
from ledgerfold.sources.schemas import REGISTER_SCHEMA


def conform_to_register_schema(df: DataFrame) -> DataFrame:
    """Select and cast the register schema's columns, filling missing ones with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in REGISTER_SCHEMA.types.items()
        )
    )


def get_next_group_id(documents: DataFrame, register: DataFrame) -> int:
    """Return the highest group ID in use plus one, with a minimum of 1."""
    group_ids = documents.select("ext_group_id").union(register.select("ext_group_id"))
    return group_ids.selectExpr("greatest(max(ext_group_id), 0) + 1").first()[0]


def get_last_failed_group(register: DataFrame) -> int | None:
    """Return the group ID of the latest run with a failed extraction, if any."""
    return (
        register.filter("status = 'FAILED'").selectExpr("max(ext_group_id)").first()[0]
    )


def assign_extraction_numbers(
    extractions: DataFrame, register: DataFrame, run_date: date, group: int
) -> DataFrame:
    """Build PENDING register rows for new extractions, numbered by company, class and VAT date.

    Numbering continues from the highest number ever assigned, except that the first extraction
    of a year gets number 1.
    """
    year, number = parse_extraction_seq(F.col("extraction_seq"))
    # Treat numbers over seven digits as malformed, unless an invoice count shows a run assigned them.
    valid_entries = conform_to_register_schema(register).filter(
        "length(extraction_seq) = 10 OR invoice_count IS NOT NULL"
    )
    high_water_mark = valid_entries.select(
        F.struct(F.max(year).alias("year"), F.max(number).alias("number"))
    )
    last_year = F.expr("nvl(last.year, 0)")
    last_number = F.expr("nvl(last.number, 0)")
    position = F.col("place")
    new_number = (
        F.when(last_year >= run_date.year % 100, last_number + position)
        .when(position == 1, 1)
        .otherwise(F.greatest(last_number, F.lit(1)) + position - 1)
    )
    ranked_extractions = _with_sequence_position(extractions).withColumn(
        "last", high_water_mark.scalar()
    )
    entry_cols = {
        "extraction_seq": extraction_seq(run_date, new_number),
        "ext_group_id": F.lit(group),
        "status": F.lit("PENDING"),
    }
    return conform_to_register_schema(ranked_extractions.withColumns(entry_cols))


def _with_sequence_position(extractions: DataFrame) -> DataFrame:
    """Add ``place``, a global row number ordered by company, class and VAT date.

    Rows are numbered within each company and class, then offset by the preceding partitions' sizes.
    """
    partition_key = F.struct("invoicing_co_id", "bill_type_name")
    counts = extractions.groupBy(partition_key.alias("series")).count()
    partition_sizes = counts.selectExpr("collect_list(struct(series, count))")
    offset = sum_array(
        F.col("sizes"),
        lambda other: F.when(other["series"] < partition_key, other["count"]),
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_key).orderBy(F.asc_nulls_last("vat_date"))
    )
    return extractions.withColumn("sizes", partition_sizes.scalar()).withColumn(
        "place", offset + row_number
    )


def worklist(register: DataFrame, companies: DataFrame, group: int) -> DataFrame:
    """Return all unprocessed extractions, flagging those from interrupted runs as ``leftover``."""
    return (
        register.filter("extraction_dat IS NULL")
        .join(companies, "invoicing_co_id", "left")
        .selectExpr(
            "extraction_seq",
            "ext_group_id",
            "invoicing_co_id",
            "invoicing_co_name",
            "bill_type_name",
            "vat_date",
            "invoice_count",
            f"ext_group_id != {group} AS leftover",
        )
    )


def record_results(
    register: DataFrame, results: DataFrame, run_date: date, group: int
) -> DataFrame:
    """Update the register with the status, total, date and run of each extraction in ``results``."""
    outcomes = results.selectExpr(
        "extraction_seq", "struct(status, tot_revenue_mny) AS result"
    )
    updates = {
        "status": F.col("result.status"),
        "tot_revenue_mny": F.col("result.tot_revenue_mny"),
        "extraction_dat": F.lit(run_date),
        "processed_group": F.lit(group),
    }
    is_processed = F.col("result").isNotNull()
    return conform_to_register_schema(
        register.join(outcomes, "extraction_seq", "left").withColumns(
            {
                name: F.when(is_processed, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    )


def invalidate_group(register: DataFrame, group: int, run_date: date) -> DataFrame:
    """Mark a rerun group's extractions INVALID, recording the prior status and invalidation date."""
    updates = {
        "status": F.lit("INVALID"),
        "prior_status": F.col("status"),
        "invalidated_dat": F.lit(run_date),
    }
    should_invalidate = F.expr(
        f"ext_group_id = {group} AND status IS DISTINCT FROM 'INVALID'"
    )
    return register.withColumns(
        {
            name: F.when(should_invalidate, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def with_ledger_totals(register: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``cell_count`` and ``allocated_mny`` from the stored ledger; null where not processed."""
    totals = ledger.groupBy("extraction_seq").agg(
        F.expr("count(*) AS cells"),
        F.expr(f"{checked_sum('post_general_mny')} AS money"),
    )
    return register.join(totals, "extraction_seq", "left").selectExpr(
        *REGISTER_SCHEMA.columns,
        "nvl2(processed_group, nvl(cells, 0), NULL) AS cell_count",
        "nvl2(processed_group, nvl2(cells, money, 0), NULL) AS allocated_mny",
    )


def summarise_run(processed_extractions: DataFrame, run_failed: bool) -> DataFrame:
    """Build the run summary by aggregating :func:`with_ledger_totals` rows by company and status."""
    metric_cols = ("tot_revenue_mny", "cell_count", "allocated_mny")
    return processed_extractions.groupBy("invoicing_co_id", "status").agg(
        F.expr("count(*) AS extraction_count"),
        F.expr("count_if(ext_group_id != processed_group) AS leftover_count"),
        *(F.expr(checked_sum(name)).alias(name) for name in metric_cols),
        F.lit(run_failed).alias("run_failed"),
    )
