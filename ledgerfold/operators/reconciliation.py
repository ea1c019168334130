"""Reconcile allocated revenue against billed revenue and post the difference."""

from pyspark.sql import DataFrame

from ledgerfold.functions.wide import WIDE_DECIMAL, try_cast_bigint
from ledgerfold.keys import BOOK_KEY, CELL_KEY, CELL_AMOUNT_COLUMNS
from ledgerfold.operators.failures import FailureReason

#: The columns of a reconciled book that :func:`ledger` and :func:`results` require.
CLOSING_COLUMNS = (
    "cells",
    "failures",
    "billed_mny",
    "allocated_mny",
    "plug_code_id",
    "plug_region",
    "plug_mny",
)

_IS_DEFAULT_CELL = "c.revenue_code_id = plug_code_id AND c.region_code = plug_region"
_HAS_OVERFLOW = " OR ".join(
    f"try_add(c.{amount_col}, diff_mny) IS NULL" for amount_col in CELL_AMOUNT_COLUMNS
)
_OUTCOME_SQL = f"""
    CASE WHEN size(failures) > 0 THEN NULL
         WHEN diff_mny IS NULL THEN '{FailureReason.OUT_OF_RANGE}'
         WHEN diff_mny = 0 THEN 'BALANCED'
         WHEN plug_code_id IS NULL THEN '{FailureReason.NO_PLUG_CODE}'
         WHEN plug_region IS NULL THEN '{FailureReason.NO_PLUG_REGION}'
         ELSE nvl(get(transform(filter(cells, c -> {_IS_DEFAULT_CELL}),
                                c -> if({_HAS_OVERFLOW}, '{FailureReason.OUT_OF_RANGE}', 'PLUGGED')), 0),
                  'LOST') END"""


def reconcile(books: DataFrame, carried: str = "0") -> DataFrame:
    """Add ``allocated_mny``, ``diff_mny`` and ``outcome`` to prorated books.

    The difference is posted to the company's default cell ('PLUGGED', with ``plug_mny``). If the
    extraction lacks that cell, the difference stays unposted ('LOST'), which is not a failure.
    The extraction fails if the company has no default cell or a sum overflows 64 bits. The outcome
    is null for a book with a failed code. ``carried`` is a SQL expression for the total of the
    cells on other pages.
    """
    allocated_sql = f"""aggregate(cells, CAST({carried} AS {WIDE_DECIMAL}),
                              (total, c) -> total + c.post_general_mny)"""
    return (
        books.selectExpr("*", f"{try_cast_bigint(allocated_sql)} AS allocated_mny")
        .selectExpr("*", "try_subtract(billed_mny, allocated_mny) AS diff_mny")
        .selectExpr("*", f"{_OUTCOME_SQL} AS outcome")
        .selectExpr(
            "* EXCEPT (failures)",
            "if(outcome = 'PLUGGED', diff_mny, 0) AS plug_mny",
            """if(outcome NOT IN ('BALANCED', 'PLUGGED', 'LOST'),
                  array(struct(bigint(NULL) AS revenue_code_id, outcome AS reason)),
                  failures) AS failures""",
        )
    )


def ledger(books: DataFrame, key: tuple[str, ...] = BOOK_KEY) -> DataFrame:
    """Explode reconciled books into cells, adding the difference to each default cell amount."""
    plug_sql = (
        "if(revenue_code_id = plug_code_id AND region_code = plug_region, plug_mny, 0)"
    )
    return books.selectExpr(
        *key, "plug_code_id", "plug_region", "plug_mny", "inline(cells)"
    ).selectExpr(
        *key,
        *CELL_KEY,
        *(
            f"{amount_col} + {plug_sql} AS {amount_col}"
            for amount_col in CELL_AMOUNT_COLUMNS
        ),
    )


def filter_successful_books(books: DataFrame) -> DataFrame:
    """Return the reconciled books with no failures, which are the ones sent to accounting."""
    return books.filter("size(failures) = 0")


def results(books: DataFrame, key: tuple[str, ...] = BOOK_KEY) -> DataFrame:
    """Return the status and totals of each reconciled book.

    Totals are zero for an extraction without a book, and null on 64-bit overflow.
    """
    return books.selectExpr(
        *key,
        "if(array_size(failures) > 0, 'FAILED', 'SUCCESS') AS status",
        "nvl2(cells, billed_mny, 0) AS tot_revenue_mny",
        "bigint(nvl(array_size(cells), 0)) AS cell_count",
        "nvl2(cells, allocated_mny + plug_mny, 0) AS allocated_mny",
    )


def split_difference_by_cause(books: DataFrame) -> DataFrame:
    """Split each difference into five causes that add up to it exactly."""

    def build_billed_sql(condition: str) -> str:
        return _build_array_sum_sql("codes", "orig_revenue_mny", condition)

    def build_proration_diff_sql(comparison: str) -> str:
        code_filter = f"{comparison} adjustment.discount_code_id"
        applied_sql = _build_array_sum_sql(
            "shares", "discount_mny", f"x.discount_code_id {code_filter}"
        )
        return (
            build_billed_sql(f"x.route = 'PRORATE' AND x.revenue_code_id {code_filter}")
            + f" - {applied_sql}"
        )

    def build_unallocated_sql(route: str, codes_col: str) -> str:
        allocated_sql = _build_array_sum_sql(
            "cells",
            "orig_revenue_mny",
            f"array_contains({codes_col}, x.revenue_code_id)",
        )
        return build_billed_sql(f"x.route = '{route}'") + f" - {allocated_sql}"

    unallocated_discounts_sql = build_billed_sql("x.route = 'ACCOUNT_DISCOUNT'") + " - "
    unallocated_discounts_sql += _build_array_sum_sql("offsets", "discount_mny")
    return (
        books.filter("outcome IS NOT NULL")
        .selectExpr(
            "*",
            "filter(codes, x -> x.route = 'RATIO').revenue_code_id AS ratio_codes",
            "filter(codes, x -> x.route = 'ACCOUNT').revenue_code_id AS account_codes",
        )
        .selectExpr(
            *BOOK_KEY,
            "diff_mny",
            f"{build_unallocated_sql('RATIO', 'ratio_codes')} AS ratio_mny",
            f"{build_unallocated_sql('ACCOUNT', 'account_codes')} + {unallocated_discounts_sql} AS account_mny",
            f"{_build_array_sum_sql('offsets', 'discount_mny', 'x.balance_mny IS NULL')} AS uncovered_mny",
            f"{build_proration_diff_sql('IS NOT DISTINCT FROM')} AS adjustment_mny",
            f"{build_proration_diff_sql('IS DISTINCT FROM')} AS proration_mny",
        )
    )


def _build_array_sum_sql(
    array_col: str, amount_field: str, condition: str = "true"
) -> str:
    """Build SQL that sums ``amount_field`` over the array elements ``x`` matching ``condition``."""
    return f"aggregate({array_col}, 0L, (total, x) -> total + if({condition}, x.{amount_field}, 0))"
