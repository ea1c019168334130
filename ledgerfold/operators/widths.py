"""Upper bounds on the width (entry count) of an extraction's book, computed before it is built.

Entries are codes, cells, offsets and applied or skipped discount shares. A code produces at most
one posting per region allowed by its policy, and each discount with a rule for that code applies
at most once to each of its cells. The adjustment discount may add one extra cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.keys import BOOK_KEY, COMPANY_CODE_KEY

_POSTING_COUNT_SQL = """
    greatest(CASE region_criteria WHEN 2 THEN array_size(sales_regions)
                                  WHEN 3 THEN mapped_regions END, 1L)"""


def book_widths(
    mapped_slices: DataFrame,
    policies: DataFrame,
    links: DataFrame,
    company_regions: DataFrame,
) -> DataFrame:
    """Return each extraction's code count and upper bounds on its postings, shares and entries.

    ``mapped_slices`` are revenue slices with a ``sales_region_id`` column.
    """
    return (
        mapped_slices.groupBy(*BOOK_KEY, "revenue_code_id")
        .agg(F.expr("count(sales_region_id) AS mapped_regions"))
        .join(policies, list(COMPANY_CODE_KEY), "left")
        .join(links, list(COMPANY_CODE_KEY), "left")
        .join(company_regions, "invoicing_co_id", "left")
        .withColumn("postings", F.expr(_POSTING_COUNT_SQL))
        .groupBy(*BOOK_KEY)
        .agg(
            F.expr("count(*) AS code_count"),
            F.expr("sum(postings) AS most_postings"),
            F.expr("sum(postings * nvl(array_size(discount_codes), 0)) AS most_shares"),
        )
        .withColumn(
            "most_entries", F.expr("code_count + most_postings + most_shares + 1")
        )
    )


def get_configured_items(
    codes: DataFrame,
    rules: DataFrame,
    region_map: DataFrame,
    company_regions: DataFrame,
) -> DataFrame:
    """Return the company and ``item`` type of every configuration row that affects book width."""
    company_tables = {"rule": rules, "mapping": region_map, "region": company_regions}
    return reduce(
        DataFrame.union,
        (
            df.selectExpr("invoicing_co_id", f"'{item}'")
            for item, df in company_tables.items()
        ),
        codes.selectExpr("bigint(NULL) AS invoicing_co_id", "'code' AS item"),
    )


def compute_width_upper_bound(items: DataFrame) -> int:
    """Return an upper bound on ``most_entries`` based only on :func:`get_configured_items`."""
    item_types = ("code", "rule", "mapping", "region")
    max_exprs = (
        f"nvl(max(count) FILTER (WHERE item = '{item}'), 0)" for item in item_types
    )
    item_counts = items.groupBy("invoicing_co_id", "item").count()
    code_count, rule_count, mapping_count, region_count = item_counts.selectExpr(
        *max_exprs
    ).first()
    return (
        code_count + (code_count + rule_count) * max(mapping_count, region_count, 1) + 1
    )
