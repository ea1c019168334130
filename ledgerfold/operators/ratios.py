"""Compute regional weights per extraction and split revenue by them exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.money import (
    booked_share,
    exact_share,
    floor_share,
    share_remainder,
)
from ledgerfold.keys import BOOK_KEY

_IS_WEIGHT_SOURCE = "derive_ratio_use = 'Y'"
_BOOK_KEY_SQL = ", ".join(BOOK_KEY)


def with_weights(codes: DataFrame) -> DataFrame:
    """Add the extraction's ``weights``, one per sales region, and their sum ``total_mny``.

    A region's weight is the total revenue of the flagged codes with that ``name_region``.
    ``weight`` is the entry that the row's own code contributes to. ``total_mny`` is null if no
    codes are flagged.
    """
    flagged_sum_sql = f"sum(if({_IS_WEIGHT_SOURCE}, orig_revenue_mny, NULL))"
    return codes.selectExpr(
        "*",
        f"""if({_IS_WEIGHT_SOURCE},
               struct(name_region AS region_code,
                      {flagged_sum_sql} OVER (PARTITION BY {_BOOK_KEY_SQL}, name_region) AS region_mny),
               NULL) AS weight""",
    ).selectExpr(
        "*",
        f"collect_set(weight) OVER (PARTITION BY {_BOOK_KEY_SQL}) AS weights",
        f"{flagged_sum_sql} OVER (PARTITION BY {_BOOK_KEY_SQL}) AS total_mny",
    )


def explode_weights(weighted_codes: DataFrame) -> DataFrame:
    """Return the weights from :func:`with_weights` as one row per valid extraction and region."""
    flagged_codes = weighted_codes.filter(f"is_valid AND {_IS_WEIGHT_SOURCE}")
    return flagged_codes.selectExpr(*BOOK_KEY, "weight.*", "total_mny").distinct()


def split_by_largest_remainder(weighted_codes: DataFrame) -> DataFrame:
    """Split ratio codes by largest remainder, so that the shares add up to the amount exactly."""
    code_window = Window.partitionBy(*BOOK_KEY, "revenue_code_id")
    residual = F.col("amount_mny") - F.sum("floor_mny").over(code_window)
    rank = F.row_number().over(code_window.orderBy(F.desc("remainder"), "region_code"))
    share = F.col("floor_mny") + (rank <= residual).cast("bigint")
    return (
        _explode_ratio_regions(weighted_codes)
        .withColumns(
            {
                "floor_mny": floor_share(*_get_quota_columns()),
                "remainder": share_remainder(*_get_quota_columns()),
            }
        )
        .select(
            *BOOK_KEY, "revenue_code_id", "region_code", share.alias("orig_revenue_mny")
        )
    )


def compute_rounding_drift(weighted_codes: DataFrame) -> DataFrame:
    """Compare each ratio code's total booked shares with the total under exact arithmetic."""
    return (
        _explode_ratio_regions(weighted_codes)
        .withColumns(
            {
                "booked": booked_share(*_get_quota_columns()),
                "exact": exact_share(*_get_quota_columns()),
            }
        )
        .groupBy(*BOOK_KEY, "revenue_code_id", "amount_mny")
        .agg(
            F.expr("sum(booked) AS booked_mny"),
            F.expr("sum(exact) AS exact_mny"),
            F.expr("count_if(booked != exact) AS differing_cells"),
        )
    )


def _explode_ratio_regions(weighted_codes: DataFrame) -> DataFrame:
    """Explode ratio codes with a non-zero total weight into one row per code and region."""
    return weighted_codes.filter("route = 'RATIO' AND total_mny != 0").selectExpr(
        *BOOK_KEY,
        "revenue_code_id",
        "orig_revenue_mny AS amount_mny",
        "total_mny",
        "inline(weights)",
    )


def _get_quota_columns() -> tuple[Column, Column, Column]:
    return F.col("region_mny"), F.col("total_mny"), F.col("amount_mny")
